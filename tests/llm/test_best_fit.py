"""Best-fit packing: every id once, whole documents, few sequences."""

from __future__ import annotations

import random

import numpy as np

from gbhours.llm import best_fit, tokenize

COLUMNS = "doc_id long, text string, piece string, settled int"  # extra columns bear names used inside the job


def _texts() -> dict[int, str | None]:
    rng = random.Random(5)
    found: dict[int, str | None] = {1: None, 2: "", 3: " \n ", 4: "one", 5: "one", 6: "a " * 64, 7: "long " * 5000}
    return found | {k: "word " * rng.randint(0, 90) for k in range(10, 400)}


def test_packs_whole_documents_in_few_sequences(spark, monkeypatch):
    texts, definition = _texts(), tokenize.tokenizer_definition(best_fit.TOKENIZER)
    encoder = tokenize.WordTokenizer(definition, 0).tokenizer
    expected = {k: np.array([*encoder.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for k, t in texts.items()}
    documents = spark.createDataFrame([(k, t, None, k) for k, t in texts.items()], COLUMNS).repartition(40)  # two levels of merging
    for pool in (best_fit.POOL_TOKENS, 300):
        monkeypatch.setattr(best_fit, "POOL_TOKENS", pool)
        rows = best_fit.pack_whole(documents, definition, capacity=64).collect()
        filled: dict[int, int] = {}
        for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert row.offset == filled.get(row.sequence_id, 0) and row.length * 4 == len(row.ids)
            filled[row.sequence_id] = row.offset + row.length
        assert max(filled.values()) <= 64
        for k, ids in expected.items():
            pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
            assert b"".join(bytes(r.ids) for r in pieces) == ids.tobytes()
            assert [(r.piece, r.start) for r in pieces] == [(n, n * 64) for n in range(-(-len(ids) // 64))]
        sizes = sorted((r.length for r in rows), reverse=True)
        rooms: list[int] = []  # first fit in one task, largest first
        for size in sizes:
            at = next((n for n, room in enumerate(rooms) if room >= size), len(rooms))
            rooms[at:at + 1] = [(rooms[at] if at < len(rooms) else 64) - size]
        assert len(filled) <= 1.05 * len(rooms)  # though each task sees ten documents
    assert best_fit.pack_whole(documents.limit(0), definition).count() == 0


def test_repeated_rows_are_packed_each(spark):
    rows = [(1, "a b", None, 0)] * 3 + [(None, "c", None, 0)]
    found = best_fit.pack_whole(spark.createDataFrame(rows, COLUMNS), tokenize.tokenizer_definition(best_fit.TOKENIZER)).collect()
    assert sorted((r.doc_id or 0, r.length) for r in found) == [(0, 2), (1, 3), (1, 3), (1, 3)]
    assert len({r.sequence_id for r in found}) == 1 and sorted(r.offset for r in found)[0] == 0
