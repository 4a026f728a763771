"""Token ids of many texts with a public tokenizer, each distinct fragment encoded once.

The supported tokenizers split a text into runs of letters, digits or marks
before they merge anything, so a text's ids are the ids of such fragments in
a row.  Training text repeats its words; finding their ids again is far
cheaper than encoding them.  Texts are handled as bytes in numpy vectors, and
the table of known fragments is a few bounded vectors as well.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

from gbhours.llm.word_hashes import byte_values, range_hashes

#: Bytes handled at once, and fragments remembered (some 30 bytes each) and encoded at once.
PART_BYTES, MAX_FRAGMENTS, ENCODE_AT_ONCE = 2_000_000, 400_000, 10_000
#: Characters of the texts that a job hands over at once.
CHUNK_CHARS = 4_000_000
#: A longer fragment is encoded wherever it stands.
MAX_FRAGMENT_BYTES = 64
#: Kinds of bytes.  Next to an unsure one (apostrophes, control characters, most of Unicode) only blanks may split.
LETTER, DIGIT, MARK, SPACE, UNSURE = range(5)
#: A long text may be cut before such a blank, whatever stands around it.
SAFE_CUT = re.compile(rb"[A-Za-z](?= [A-Za-z])")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    kinds = np.full(256, UNSURE, np.uint8)
    for code in range(128):
        char = chr(code)
        if char.isalnum():
            kinds[code] = LETTER if char.isalpha() else DIGIT
        elif char in "\t\n\v\f\r ":
            kinds[code] = SPACE
        elif char.isprintable() and char != "'":
            kinds[code] = MARK
    return kinds


def fragment_borders(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where fragments begin in UTF-8 ``data``: at every text border and wherever a split changes no id.

    Those places are between letters, digits and marks of different kinds;
    before white space that follows other text; and after a single line end
    or tab.  A blank stays with what follows it.
    """
    kind = _kinds()[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # with the next byte: accented Latin letters, and two signs
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = LETTER
    before, here = kind[:-1], kind[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (before != here) & (before < UNSURE) & (here < UNSURE) & (before != SPACE)
    after = np.flatnonzero((before == UNSURE) & (here == SPACE))  # the character before white space may itself be white
    last, second, third = (data[np.maximum(after - k, 0)] for k in range(3))
    blank = (second == 0xC2) | np.isin(third, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x80, 0x81, 0x9A))
    cut[after[(last == ord("'")) | (last >= 0x80) & ~blank] + 1] = True
    cut[borders] = True
    ends = np.flatnonzero((before == SPACE) & (data[:-1] != ord(" ")) & (here < SPACE))
    cut[ends[cut[ends]] + 1] = True
    return np.flatnonzero(cut)


class WordTokenizer:
    """Encodes lists of texts; ``definition`` is the JSON of a ``tokenizers`` file.

    The tokenizer's special strings count as ordinary text.  Fragments are
    told apart by 64-bit hashes and their lengths.  ``remembered`` bounds the
    table of known fragments, by default to ``MAX_FRAGMENTS``.
    """

    def __init__(self, definition: str, end_id: int, remembered: int | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.end_id, self.remembered = end_id, remembered
        self._forget(np.zeros(0, bool))

    def _forget(self, keep: np.ndarray) -> None:
        """Starts anew with the known fragments that ``keep`` marks."""
        if keep.any():
            sizes = self.sizes[keep]
            self.ids = _gather(self.ids, self.places[keep], sizes)
            self.keys, self.sizes, self.places = self.keys[keep], sizes, np.cumsum(sizes) - sizes
        else:
            self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
            self.sizes, self.places = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.again = np.zeros(len(self.keys), bool)

    def _encoded(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all fragments in a row, and how many each has."""
        ids, sizes = [np.zeros(0, np.uint32)], []
        for at in range(0, len(fragments), ENCODE_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(fragments[at : at + ENCODE_AT_ONCE], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.array(sizes, np.int64)

    def _encode_part(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts between ``borders``, and how many each has."""
        cuts = fragment_borders(data, borders)
        starts, stops = cuts[:-1], cuts[1:]
        keys = range_hashes(byte_values()[data], starts, stops)
        distinct, first, which = _distinct(keys)
        text = data.tobytes()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        self.again[at[known]] = True
        fresh = np.flatnonzero(~known)
        ids, sizes = self._encoded([text[a:b].decode() for a, b in zip(starts[first[fresh]].tolist(), stops[first[fresh]].tolist(), strict=True)])
        place, count = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        place[known], count[known] = self.places[at[known]], self.sizes[at[known]]
        place[fresh], count[fresh] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        found = _gather(np.concatenate([self.ids, ids]), place[which], count[which])
        upto = np.concatenate([[0], np.cumsum(count[which])])
        self._remember(distinct, at, fresh, ids, sizes, stops[first] - starts[first])
        return found, np.diff(upto[np.searchsorted(cuts, borders)])

    def _remember(self, keys, at, fresh, ids, sizes, widths) -> None:
        short = widths[fresh] <= MAX_FRAGMENT_BYTES
        new, sizes_new = fresh[short], sizes[short]
        places = len(self.ids) + np.cumsum(sizes_new) - sizes_new
        self.ids = np.concatenate([self.ids, ids[np.repeat(short, sizes)]])
        self.keys, self.sizes = np.insert(self.keys, at[new], keys[new]), np.insert(self.sizes, at[new], sizes_new)
        self.places, self.again = np.insert(self.places, at[new], places), np.insert(self.again, at[new], False)
        most = self.remembered or MAX_FRAGMENTS
        if len(self.keys) > most:
            self._forget(self.again if self.again.sum() <= most // 2 else np.zeros(0, bool))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text followed by the end id, and where each text begins (one more than texts)."""
        counts, parts = np.ones(len(texts), np.int64), []
        held: list[tuple[int, bytes]] = []

        def flush() -> None:
            borders = np.cumsum([0, *(len(piece) for _, piece in held)])
            ids, sizes = self._encode_part(np.frombuffer(b"".join(piece for _, piece in held), np.uint8), borders)
            parts.append(ids)
            np.add.at(counts, [k for k, _ in held], sizes)
            held.clear()

        size = 0
        for k, text in enumerate(texts):
            data, start = text.encode(), 0
            while start < len(data):
                cut = SAFE_CUT.search(data, start + PART_BYTES)
                stop = cut.end() if cut else len(data)
                if held and size + stop - start > PART_BYTES:
                    flush()
                    size = 0
                held.append((k, data[start:stop]))
                size, start = size + stop - start, stop
        if held:
            flush()
        stops = np.cumsum(counts)
        ids = np.full(int(counts.sum()), self.end_id, np.uint32)
        ends = np.zeros(len(ids), bool)
        ends[stops - 1] = True
        ids[~ends] = np.concatenate([np.zeros(0, np.uint32), *parts])
        return ids, np.concatenate([[0], stops])


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys in order, a place of each, which of them every key is); np.unique needs a slower, stable sort."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], order[new], which


def _gather(ids: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``ids[place : place + size]`` of each place, in a row."""
    upto = np.cumsum(sizes)
    return ids[np.repeat(places - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str, end_id: int, remembered: int | None = None) -> WordTokenizer:
    """The tokenizer of this Python process; later tasks find its fragments again."""
    return WordTokenizer(definition, end_id, remembered)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR; tasks get it from the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def chunks(doc_ids: list, texts: list, limit: int = CHUNK_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Splits a batch so that no chunk but a single long text exceeds ``limit`` characters; null becomes empty."""
    start = size = 0
    texts = [text or "" for text in texts]
    for k, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield doc_ids[start:k], texts[start:k]
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield doc_ids[start:], texts[start:]
