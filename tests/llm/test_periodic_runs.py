"""Periodic runs against brute force over all periods."""

from __future__ import annotations

import hashlib
import random
import re

from gbhours.llm import periodic_runs, word_hashes


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - q:
            stop = start
            while stop < len(words) - q and words[stop] == words[stop + q]:
                stop += 1
            if stop + q - start >= max(12, 2 * q):
                found.setdefault((start, stop + q), q)
            start = stop + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda run: (run[0], run[2]))


def _texts() -> list[str | None]:
    rng = random.Random(9)
    texts = [None, "", " \t\n ", "a", "a " * 11, "a " * 12, " a\n" * 300, "x" * 5000, "é ß " * 40]
    for _ in range(300):
        words = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):  # copies of a stretch, each with another period
            at, size = rng.randrange(len(words) + 1), rng.randint(1, 40)
            words[at:at] = (words[at : at + size] or ["z"]) * rng.randint(1, 5)
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    return texts


def test_runs_equal_brute_force(spark):
    texts = _texts()
    schema = "doc_id long, text string, runs string, n_words int"  # extra columns bear names of the result
    documents = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)] + [(5, texts[5], "x", 2)], schema).repartition(3)
    for row in periodic_runs.run_digest(periodic_runs.periodic_runs(documents)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = brute_force(words)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        listed = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        a, n, q = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), a, n, q), texts[row.doc_id]
        assert row.exponent_milli == (1000 * n // q if runs else None)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic_runs.periodic_runs(documents.limit(0)).count() == 0


def test_short_texts_after_long_ones():
    rng = random.Random(2)
    texts = [rng.choices("abc", k=3000), *(rng.choices("ab", k=3) * rng.randint(4, 9) for _ in range(60))]
    values = word_hashes.np.array([ord(w) for words in texts for w in words], word_hashes.U)
    borders = word_hashes.np.cumsum([0, *map(len, texts)])
    found = zip(*(part.tolist() for part in periodic_runs.find_runs(word_hashes.mix(values), borders)), strict=True)
    expected = [(a + int(at), a + int(at) + n, q) for at, words in zip(borders, texts) for a, n, q in brute_force(words)]
    assert list(found) == expected


def test_words_of_long_texts_hash_like_those_of_short_ones(monkeypatch):
    rng = random.Random(1)
    data = " ".join("".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(900)).encode()
    array = word_hashes.np.frombuffer(data, word_hashes.np.uint8)
    whole = word_hashes.words_of(array, word_hashes.np.array([0, len(data)]))
    monkeypatch.setattr(word_hashes, "CHUNK_BYTES", 50)
    for one, two in zip(whole, word_hashes.words_of(array, word_hashes.np.array([0, len(data)])), strict=True):
        assert one.tolist() == two.tolist()
