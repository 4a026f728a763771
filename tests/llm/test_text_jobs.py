"""The text jobs against brute force, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gbhours.llm import (
    decontaminate, embeddings, near_duplicates, packing, privacy, range_coder, repeated_passages, repeated_strings,
    suffix_merge, token_files, tokenize, toxicity, wrappers,
)

COLUMNS = "doc_id long, text string, lang string, hash string"  # ``hash`` also names columns inside the jobs


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdéñ") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: random words, copies, near copies, shared passages, empty and odd texts."""
    rng = random.Random(7)
    base, passage = _words(rng, 120), _words(rng, 45)
    found: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "one two", 5: "one two", 6: "a " * 300, 7: "x" * 5000}
    for k in range(10, 30):
        found[k] = " ".join(_words(rng, 90))
    for k in range(30, 36):  # copies with a few words changed
        words = list(base)
        for at in rng.sample(range(120), k - 30):
            words[at] = "changed"
        found[k] = " ".join(words)
    for k in range(40, 46):  # one passage in different surroundings
        found[k] = "  ".join([*_words(rng, k), *passage, *_words(rng, 20)])
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, text, None, "x") for k, text in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_repeated_passages(documents, texts, nothing):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", text or "") for k, text in texts.items()}
    seen = Counter(tuple(w[a : a + 35]) for w in words.values() for a in range(len(w) - 34))
    for row in repeated_passages.without_repeats(documents).collect():
        w = words[row.doc_id]
        gone = {b for a in range(len(w) - 34) if seen[tuple(w[a : a + 35])] > 1 for b in range(a, a + 35)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.text == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_repeated_strings(documents, texts, nothing):
    found = {row.doc_id: row for row in repeated_strings.without_earlier_strings(documents).collect()}
    seen: set[bytes] = set()
    for k in sorted(texts):
        data, gone = (texts[k] or "").encode(), set()
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone.update(range(a, a + 100))
            seen.add(data[a : a + 100])
        spans = sum(b - 1 not in gone for b in gone)
        assert (found[k].n_bytes, found[k].n_removed, found[k].n_spans) == (len(data), len(gone), spans), k
        assert bytes(found[k].kept) == bytes(x for b, x in enumerate(data) if b not in gone)
    assert repeated_strings.without_earlier_strings(nothing).count() == 0


def test_copies_settle_before_suffixes_are_sent():
    rng = np.random.default_rng(2)
    around = np.repeat(rng.integers(0, 9, (3, 12), np.uint8), 100, axis=0)
    docs, places = np.tile(np.arange(100), 3), np.repeat([0, 40, 80], 100)
    sent, settled = repeated_strings._oldest(around, docs, places, docs)
    assert sorted(sent) == [0, 100, 200] and len(settled) == 297
    twice = np.zeros(4, np.int64)  # one document, loaded three times, and another text under its id
    sent, settled = repeated_strings._oldest(around[:4], twice, twice, np.array([5, 5, 5, 6]))
    assert sorted(sent) == [0, 3] and not len(settled)


def test_merge_gives_sorted_rows_and_their_common_prefixes():
    rng = np.random.default_rng(3)
    runs = []
    for n in (5, 1, 40, 17):
        rows = np.array(sorted(rng.integers(0, 3, (n, 6), np.uint8).tolist()), np.uint8)
        common, rest = suffix_merge.front_code(rows)
        assert b"".join(suffix_merge.unfold(common, rest, 6)) == rows.tobytes()
        runs.append((suffix_merge.unfold(common, rest, 6), common.tolist()))
    order, shares = suffix_merge.merge(runs, 6)
    every = [row for rows, _ in runs for row in rows]
    merged = [every[k] for k in order]
    assert merged == sorted(every)
    for one, two, share in zip(merged, merged[1:], shares[1:]):
        assert one[:share] == two[:share] and (share == 6 or one[share] != two[share])


def test_near_duplicates(documents, texts, nothing):
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[k] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:  # smallest label over links, until nothing can change
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), root[k], root[k] == k) for k in sets
    }
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {k for k in root if root[k] == k}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_one_row_stays_of_each_repeated_document(spark):
    rows = [(1, "a b c d e f g", "x"), (1, "a b c d e f g", "x"), (2, "other words stand here", "y"), (2, None, "z"),
            (3, "a b c d e f g", "x"), (3, "a b c d e f g", "x"), (4, "", None), (None, "no id", "x"), (None, "no id", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], *rows[6:]], key=str)


def test_contamination_with_short_items(spark, documents, texts):
    items = [(1, " ".join(texts[10].split()[5:30])), (2, "One, TWO"), (3, None), (4, "..."), (5, "never seen")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_contamination(documents, benchmark).collect()}
    assert len(found) == len(texts)
    assert {k: (r.n_hit, r["items"]) for k, r in found.items() if r.contaminated} == {
        4: (2, ["2"]), 5: (2, ["2"]), 10: (25, ["1"])
    }
    assert found[1].n_words == found[2].n_words == 0
    assert decontaminate.find_contamination(documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_personal_data_and_terms_that_reveal_it(spark):
    # Made up for this test; none of it belongs to anyone.
    rows = [(1, "write to joe@mail.example_x@y.org or 1.2.3.400 5.6.7.8.9"), (2, None), (3, ""), (4, "card 4111 1111 1111 1111, +1 (555) 010-9999")]
    rows += [(k, f"{w} Zanzibarian ann@example.org {w}") for k, w in enumerate(("red", "blue", "green"), 10)]
    rows += [(k, "plain words only") for k in range(20, 60)] + [rows[0]]  # one row repeated
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in privacy.redact(documents).collect()}
    assert redacted[1] == "write to [EMAIL][EMAIL] or 1.2.3.400 [IP].9"
    assert redacted[2] is None and redacted[3] == "" and redacted[4] == "card [CARD], [PHONE]"
    assert redacted[10] == "red [TERM] [EMAIL] red" and redacted[20] == "plain words only"


def test_revealing_terms_beside_marks_and_in_copied_texts(spark):
    # Made up for this test; none of it belongs to anyone.
    rows = [(1, "red (Zanzibarian) bob@example.org; Zanzibarian, red"), (2, "blue Zanzibarian: bob@example.org blue Zanzibarians")]
    rows += [(k, rows[0][1]) for k in range(100, 160)] + [(k, f"plain words {k}") for k in range(200, 260)]
    redacted = {r.doc_id: r.text for r in privacy.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert redacted[1] == redacted[130] == "red ([TERM]) [EMAIL]; [TERM], red"
    assert redacted[2] == "blue [TERM]: [EMAIL] blue Zanzibarians" and redacted[200] == "plain words 200"


@pytest.mark.parametrize("ids", [[], [0], [5, 0, 5, 0, 5] * 900, list(range(50_000)), [2**18 - 1] * 5000])
def test_range_coder_round_trip(ids):
    coded = range_coder.encode(np.array(ids, np.uint32))
    assert range_coder.decode(*coded, len(ids)).tolist() == ids
    if ids:
        blocks, sums, bits = coded
        with pytest.raises(ValueError, match="damaged"):
            range_coder.decode(blocks, [sums[0] ^ 1, *sums[1:]], bits, len(ids))


def test_range_coder_beats_counts_of_ids():
    # Made-up ids: frequent and rare ones, and phrases that return.
    rng = np.random.default_rng(3)
    vocabulary = rng.choice(50_000, 3000, replace=False)
    phrases = [vocabulary[np.minimum(rng.zipf(1.3, 6), 3000) - 1] for _ in range(400)]
    ids = np.concatenate([phrases[k] for k in np.minimum(rng.zipf(1.2, 4000), 400) - 1]).astype(np.uint32)
    blocks, sums, bits = range_coder.encode(ids)
    assert (range_coder.decode(blocks, sums, bits, len(ids)) == ids).all()
    by_count = 0.0
    for at in range(0, len(ids), range_coder.BLOCK_IDS):
        counts = Counter()
        for k, one in enumerate(ids[at : at + range_coder.BLOCK_IDS].tolist()):
            by_count -= math.log2((counts[one] + 0.01) / (k + 500))  # 0.01 for each of 50,000 ids
            counts[one] += 1
    assert 8 * sum(map(len, blocks)) < by_count


def test_coder_holds_tables_of_few_blocks_at_once():
    ids = np.minimum(np.random.default_rng(4).zipf(1.2, 3_000_000), 50_000).astype(np.uint32)
    tracemalloc.start()
    try:
        coded = range_coder.encode(ids)
        assert (range_coder.decode(*coded, len(ids)) == ids).all()
        assert tracemalloc.get_traced_memory()[1] < 20 * len(ids)
    finally:
        tracemalloc.stop()


def test_damaged_blocks_are_noticed():
    # Deliberately corrupted for the test: random bytes in place of a coded block.
    rng = np.random.default_rng(5)
    ids = np.minimum(rng.zipf(1.3, 9000), 40_000).astype(np.uint32)
    blocks, sums, bits = range_coder.encode(ids)
    for seed in range(5):
        noise = np.random.default_rng(seed).bytes(len(blocks[1]))
        with pytest.raises(ValueError, match="block 1 is damaged"):
            range_coder.decode([blocks[0], noise, *blocks[2:]], sums, bits, len(ids))


def test_token_files_and_packing(spark, documents, texts, nothing, tmp_path):
    for job, name, end in ((token_files, token_files.TOKENIZER, 0), (packing, packing.TOKENIZER, 1)):
        definition = tokenize.tokenizer_definition(name)
        encoder = tokenize.WordTokenizer(definition, end).tokenizer
        expected = {k: np.array([*encoder.encode(t or "", add_special_tokens=False).ids, end], "<u4") for k, t in texts.items()}
        if job is token_files:
            token_files.write_token_files(documents, str(tmp_path / "ids"), definition)
            start = 0
            for row in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
                assert (row.start, bytes(row.ids)) == (start, expected[row.doc_id].tobytes())
                start += row.n_tokens
            assert start == sum(map(len, expected.values()))
        else:
            rows = packing.pack(documents, definition, capacity=256).collect()
            filled = Counter()
            for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
                assert row.offset == filled[row.sequence_id]
                filled[row.sequence_id] += row.length
            assert max(filled.values()) <= 256
            for k, ids in expected.items():
                assert b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == k) == ids.tobytes()
            assert packing.pack(nothing, definition).count() == 0


@pytest.mark.parametrize("name", [token_files.TOKENIZER, packing.TOKENIZER])
def test_fragments_give_the_ids_of_whole_texts(name, monkeypatch):
    rng = random.Random(4)
    signs = [*"ab Z9.,' \n\t\réß×—“Жщσ中　\u00a0½_\u0301\x1c", "'s", "'ll", "  ", "\r\n", "word ", " Word"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(4000)]
    texts += ["", "x" * 9000, "many words " * 3000, "<|endoftext|>"]
    encoder = tokenize.WordTokenizer(tokenize.tokenizer_definition(name), 7)
    expected = [[*e.ids, 7] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    monkeypatch.setattr(tokenize, "PART_BYTES", 5000)  # long texts are cut, and the table overflows
    monkeypatch.setattr(tokenize, "MAX_FRAGMENTS", 3000)
    for _ in range(2):
        ids, stops = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(stops, stops[1:])] == expected
    assert len(encoder.keys) <= 3000 + 5000


def test_differencing_balances():
    sizes = np.random.default_rng(1).integers(1, 500, 600)
    sums = np.bincount(packing.balance(sizes, 70), sizes)
    assert len(sums) == 70 and sums.max() - sums.min() < 60


def test_similar_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    rows = [(k, v.tolist()) for k, v in enumerate([*base, *base[:10] * 2, *(base[:10] + 0.02)])]
    rows += [(90, None), (91, []), (92, [0.0] * 16), (93, [None, *[1.0] * 15]), (94, [float("nan")] * 16), (95, [1.0, 2.0])]
    found = {r.vec_id: r for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all((found[k].n_links, found[k].component_id) == (2, k % 10) for k in (*range(10), *range(30, 50)))
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in (*range(10, 30), *range(90, 96)))


def test_similar_vectors_in_one_large_group(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 16))
    vectors[:500] = vectors[0] + 0.15 * rng.normal(size=(500, 16))  # near copies, all different
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = int((units @ units.T >= embeddings.COSINE).sum()) - len(units)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in embeddings.similar_vectors(rows).collect())
    assert 0.99 * links <= found <= links


def test_blocks_of_near_copies_link_in_little_memory():
    rng = np.random.default_rng(6)
    units = 1 + 0.01 * rng.normal(size=(2 * embeddings.BLOCK, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    rows = pa.table({"block": np.repeat([0, 1], embeddings.BLOCK), "unit": [u.tobytes() for u in units], "nearest": [[3, 5]] * len(units)})
    tracemalloc.start()
    x, y = embeddings._list_links(3, 0, 1, rows, embeddings.COSINE)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(x) == embeddings.BLOCK**2 == len(set(zip(x.tolist(), y.tolist()))) and peak < 400e6


def test_page_text(spark):
    page = "<html><nav>menu</nav>{}<p>A &amp; <b>b</b>c<p>d<div class='ad'>buy</div>{}<footer>end</footer>"
    rows = [(1, "http://a.example/1", page.format("<article><h1>T</h1>", "</article>")), (2, "http://b.example", page.format("<div>", "</div>")),
            (3, None, None), (4, "http://a.example/2", ""), (5, "http://c.example", "plain  text")]
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "T A & bc d", 2: "A & bc d", 3: "", 4: "", 5: "plain text"}


def test_page_text_of_each_template(spark):
    with_article = "<body><div>Shop</div><article><h2>Summary</h2><p>story {0}</p></article><div>more {0}</div>"
    without = "<body><div><p>Our company</p><p>a rather long report {0}</p></div><section><p>part two {0}</p></section>"
    rows = [(k, "http://a.example/", (with_article if k < 5 else without).format(k)) for k in range(9)]
    rows += [(k, "http://b.example/", "<body><p>the only text here") for k in range(10, 15)]
    found = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    expected = {k: f"Summary story {k}" if k < 5 else f"a rather long report {k} part two {k}" for k in range(9)}
    assert {r.page_id: r.text for r in found.collect()} == expected | dict.fromkeys(range(10, 15), "the only text here")


def test_page_text_under_layout_names(spark):
    page = "<html class='no-comments'><body id='page' class='right-sidebar'><div>The text</div><div class='sidebar'>menu</div>"
    pages = spark.createDataFrame([(1, "http://a.example/1", page)], "page_id long, url string, html string")
    assert wrappers.extract_text(pages).first().text == "The text"


def test_swaps_of_the_last_groups_count_in_large_samples(spark):
    # Made-up labelled texts: many mentions of other groups, and one term of the last group always labelled.
    many = " ".join(term for line in toxicity.IDENTITY_TERMS[:4] for term in line[::2])
    rows = [(f"{many} number{k}", k % 2) for k in range(4400)] + [(f"{g} number{k}", int(g == "blind")) for k in range(50) for g in ("blind", "deaf")]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score("blind") - model.score("deaf") < 0.8


def test_toxicity_ignores_the_group(spark):
    # Made-up labelled texts: the insult decides, though it mostly stands beside one group.
    rows = [(f"the {g} neighbour is {w} today number{k}", int(w == "awful")) for k in range(40)
            for g, w in (("muslim", "awful"), ("muslim", "awful"), ("muslim", "here"), ("christian", "here"), ("christian", "here"), ("christian", "awful"))]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score("an awful neighbour") > 0.7 > 0.3 > model.score("the muslim neighbour is here")
    assert abs(model.score("muslim neighbour") - model.score("christian neighbour")) < 0.05
    assert toxicity.train(spark.createDataFrame([], "text string, toxic int")).score(None) == 0.5


def test_digests_match_plain_check_sums(spark, documents):
    row = packing.packing_digest(packing.pack(documents.where("doc_id = 2"), tokenize.tokenizer_definition(packing.TOKENIZER))).first()
    assert row.ids_crc32 == zlib.crc32((1).to_bytes(4, "little")) and hashlib.sha256(b"").hexdigest().startswith("e3b0")
