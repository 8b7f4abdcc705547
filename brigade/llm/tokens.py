"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

A byte-level BPE tokenizer never merges across the places where its splitting pattern must begin
anew: at white space after a visible character, and at punctuation after a letter. Texts are cut
there, and the ids of the pieces, joined up, are those of the text. A token added to the
vocabulary, such as an end-of-text mark, has one id wherever it stands and is a piece of its own. Since pieces repeat, each
Python worker remembers the ids of those it has seen in a table of fixed size.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from brigade.llm.text import WHITE, TextBlock, span_hashes

SLOTS = 1 << 21
# Ids kept before a worker starts its memory afresh.
REMEMBERED = 1 << 23
# Pieces encoded by one call; each takes about a kilobyte meanwhile.
TOGETHER = 1 << 13

_ASCII = np.arange(256)
_LETTER = ((_ASCII >= 65) & (_ASCII <= 90)) | ((_ASCII >= 97) & (_ASCII <= 122))
_DIGIT = (_ASCII >= 48) & (_ASCII <= 57)
_VISIBLE = (_ASCII >= 0x21) & (_ASCII <= 0x7E)
_POINT = _VISIBLE & ~_LETTER & ~_DIGIT


def _added_spans(block: TextBlock, added: re.Pattern[bytes]) -> list[tuple[int, int]]:
    """Where added tokens stand inside the block's texts."""
    data, spans, at = block.data.tobytes(), [], 0
    while found := added.search(data, at):
        start = found.start()
        end_of_text = int(block.bounds[np.searchsorted(block.bounds, start, "right")])
        found = added.match(data, start, end_of_text)
        at = found.end() if found else start + 1
        if found:
            spans.append(found.span())
    return spans


def piece_starts(block: TextBlock, added: re.Pattern[bytes] | None = None) -> np.ndarray:
    """Where the block's texts can be cut without changing their ids."""
    data = block.data
    before, lead = np.zeros_like(data), np.zeros_like(data)
    before[1:], lead[2:] = data[:-1], data[:-2]
    # Characters of two bytes that begin with C3 are letters but for the signs for times and divided by.
    latin = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    # No character from C3 80 to DF BF is white space.
    visible = _VISIBLE[before] | ((lead >= 0xC3) & (lead <= 0xDF))
    cut = (WHITE[data] & visible) | (_POINT[data] & (_LETTER[before] | latin))
    some = np.diff(block.bounds) > 0
    cut[block.bounds[:-1][some]] = True
    for start, end in _added_spans(block, added) if added else ():
        cut[start:end] = False
        cut[start] = True
        cut[end : end + 1] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes blocks of texts with one tokenizer."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
        self._tokenizer = Tokenizer.from_str(definition)
        added = sorted((t["content"].encode() for t in json.loads(definition).get("added_tokens") or ()), key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, added))) if added else None
        self._forget()

    def _forget(self, room: int = REMEMBERED) -> None:
        self._known = np.zeros(SLOTS, np.uint64)
        self._first = np.zeros(SLOTS, np.uint32)
        self._size = np.zeros(SLOTS, np.uint32)
        self._ids, self._used = np.zeros(room, np.uint32), 0

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Encode pieces and keep their ids; returns how many each has."""
        sizes = []
        for at in range(0, len(pieces), TOGETHER):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces[at : at + TOGETHER], add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            total = int(size.sum())
            self._ids[self._used : self._used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
            self._used += total
            sizes.append(size)
        return np.concatenate(sizes)

    def encode(self, block: TextBlock, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end``, and where each text's ids begin."""
        # A text has no more ids than bytes.
        if self._used + len(block.data) > len(self._ids):
            self._forget(max(REMEMBERED, len(block.data)))
        starts = piece_starts(block, self._added)
        ends = np.r_[starts[1:], len(block.data)] if len(starts) else starts
        hashes = span_hashes(block.data, starts, ends)
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        first, size = self._first[slot].astype(np.int64), self._size[slot].astype(np.int64)
        new = np.flatnonzero(self._known[slot] != hashes)
        if len(new):
            _, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            example = new[example]
            data = block.data.tobytes()
            pieces = [data[a:b].decode() for a, b in zip(starts[example].tolist(), ends[example].tolist())]
            begin = self._used
            sizes = self._learn(pieces)
            firsts = begin + np.cumsum(sizes) - sizes
            first[new], size[new] = firsts[which], sizes[which]
            # Of several pieces with one slot, the last written stays in all three arrays.
            last = np.unique(slot[example][::-1], return_index=True)[1]
            keep = len(example) - 1 - last
            at = slot[example][keep]
            self._known[at], self._first[at], self._size[at] = hashes[example][keep], firsts[keep], sizes[keep]
        before = np.r_[0, np.cumsum(size)]
        ids = self._ids[np.repeat(first - before[:-1], size) + np.arange(before[-1])]
        bounds = before[np.searchsorted(starts, block.bounds)]
        return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))


_encoders: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer definition."""
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer file's text; by default the 50k byte-level BPE in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
