"""Token ids of whole texts with a byte-level BPE vocabulary.

The vocabulary splits a text before white space that follows another
character, so such a piece has the same ids wherever it stands.  Ids of
pieces are remembered and copied to every place: text repeats its words, and
encoding them is what costs time.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import tiktoken

from statframe.llm.words import span_hashes, text_bytes

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 2
#: How the vocabulary splits a text into pieces before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@functools.lru_cache(maxsize=2)
def load(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the number of bytes of each id; loaded once in a Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for word, rank in ranks.items():
        sizes[rank] = len(word)
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


class _Pieces:
    """Ids of pieces met before, by hash; a newer piece takes the place of an older one with its slot."""

    SLOTS, STORE = 1 << 20, 1 << 22

    def __init__(self, path: str) -> None:
        self.encoding, self.sizes = load(path)
        self.store = np.zeros(self.STORE, np.uint32)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(self.SLOTS, np.uint64)
        self.begin = np.zeros(self.SLOTS, np.int32)
        self.count = np.zeros(self.SLOTS, np.int32)
        self.used = 0

    def add(self, ids: np.ndarray) -> int:
        """Where the ids now stand in the store."""
        if self.used + len(ids) > len(self.store):
            self.store = np.concatenate([self.store, np.zeros(len(self.store) + len(ids), np.uint32)])
        at, self.used = self.used, self.used + len(ids)
        self.store[at:self.used] = ids
        return at

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces: where the ids of each begin in the store, and how many there are."""
        # White space at a piece's end would merge with that before the next one; outside ASCII it may begin with C2 or E1-E3.
        last = data[end - 1]
        open_end = (last == 32) | ((last - np.uint8(9)) < 5) | (data[np.maximum(end - 2, 0)] == 0xC2)
        open_end |= (data[np.maximum(end - 3, 0)] - np.uint8(0xE1)) < 3
        plain = np.isin(data[start], (32, 10)) & (end - start < 200) & ~open_end
        begin, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        joined, raw = np.flatnonzero(plain), data.tobytes()
        if len(joined):
            text = b"".join([raw[a:b] for a, b in zip(start[joined].tolist(), end[joined].tolist(), strict=True)])
            ids = np.asarray(self.encoding.encode_ordinary(text.decode()), np.uint32)
            until = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(end[joined] - start[joined]), "left") + 1
            count[joined] = np.diff(until, prepend=0)
            begin[joined] = self.add(ids) + until - count[joined]
        for k in np.flatnonzero(~plain):
            ids = np.asarray(self.encoding.encode_ordinary(raw[start[k]:end[k]].decode()), np.uint32)
            begin[k], count[k] = self.add(ids), len(ids)
        return begin, count

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``learn`` for all pieces of a slice, encoding only those not met before."""
        if self.used > self.STORE:
            self.store = self.store[:self.STORE].copy()
            self.forget()
        hashes = span_hashes(data.astype(np.uint64), start, end)
        slot = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        begin, count = self.begin[slot], self.count[slot]
        new = np.flatnonzero(self.hashes[slot] != hashes)
        if len(new):
            unseen, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            where, many = self.learn(data, start[new[at]], end[new[at]])
            begin[new], count[new] = where[which], many[which]
            slot = (unseen & np.uint64(self.SLOTS - 1)).astype(np.int64)
            self.hashes[slot], self.begin[slot], self.count[slot] = unseen, where, many
        return begin, count


@functools.lru_cache(maxsize=2)
def _pieces(path: str) -> _Pieces:
    return _Pieces(path)


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row (uint32) and where each text begins (one more than texts).

    A null text is empty.  Strings that look like special tokens are ordinary text.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    space = (data == 32) | ((data - np.uint8(9)) < 5)
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    wide = np.flatnonzero(((data & 0xFC) == 0xE0) & (data != 0xE0) | (data == 0xC2))
    for d in np.unique(np.searchsorted(offsets, wide, "right") - 1):
        cut[offsets[d]:offsets[d + 1]] = False  # may hold white space outside ASCII: one piece
    cut[offsets[offsets < len(data)]] = True
    start = np.flatnonzero(cut)
    pieces = _pieces(path)
    begin, count = pieces.find(data, start, np.append(start[1:], len(data)))
    ends = np.cumsum(count)
    places = np.repeat((begin - (ends - count)).astype(np.int32), count) + np.arange(ends[-1], dtype=np.int32)
    return pieces.store[places], np.concatenate([[0], ends])[np.searchsorted(start, offsets)]
