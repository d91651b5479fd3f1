"""Subword ids of whole texts, with a cache of already encoded units.

A byte-level BPE tokenizer never lets a token cross a single space that stands
between two visible characters. Texts are cut there, each distinct unit is
encoded once by the tokenizer, and later occurrences are looked up by a 64-bit
hash. The ids equal those of encoding each text as a whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from cityweather.llm.text import span_hashes

#: units kept by one Python worker; a full cache is dropped and refilled
CACHE_UNITS = 1_500_000
#: text encoded at a time
ENCODE_BYTES = 1 << 20

# bytes that surely are, or surely end, a visible character: other bytes may belong to Unicode white space
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_LEADS = _VISIBLE.copy()
_LEADS[0xC3:0xE0] = True
_TWO_BYTE = np.zeros(256, dtype=bool)
_TWO_BYTE[0xC3:0xE0] = True


def id_dtype(vocab_size: int) -> np.dtype:
    """The smallest little-endian unsigned type that holds every id."""
    return np.dtype("<u2") if vocab_size <= 1 << 16 else np.dtype("<u4")


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a text may be cut without changing its ids: document starts and single spaces."""
    cut = data == 0x20
    if len(data) > 2:
        before = _VISIBLE[data[1:-1]] | ((data[1:-1] >= 0x80) & _TWO_BYTE[data[:-2]])
        cut[2:-1] &= before[:-1] & _LEADS[data[3:]]
        cut[:2] = cut[-1] = False
        # a space next to a document boundary has no visible neighbour there
        edges = offsets[1:-1]
        for shift in (-1, 0, 1):
            near = edges + shift
            cut[near[(near >= 0) & (near < len(data))]] = False
    else:
        cut[:] = False
    firsts = offsets[:-1][offsets[1:] > offsets[:-1]]
    cut[firsts] = True
    return np.flatnonzero(cut)


class UnitEncoder:
    """Encodes chunks of documents into one flat id array.

    Special tokens written out in a text, such as ``<|endoftext|>``, get their own ids as the
    tokenizer gives them, or those of plain text if ``plain`` is set.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.vocab_size = self.tokenizer.get_vocab_size()
        self.dtype = id_dtype(self.vocab_size)
        self.opens_unit = np.zeros(self.vocab_size, dtype=bool)
        self.opens_unit[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith("Ġ")]] = True
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int32)
        self.length = np.zeros(0, dtype=np.int32)
        self.pool = np.zeros(0, dtype=self.dtype)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Encode each distinct unit once and add it to the cache."""
        new, where = np.unique(hashes, return_index=True)
        starts, ends = starts[where], ends[where]
        spaces = np.concatenate([[0], np.cumsum(data == 0x20)])
        joins = (data[starts] == 0x20) & (spaces[ends] - spaces[starts] == 1)
        joined, alone = np.flatnonzero(joins), np.flatnonzero(~joins).tolist()
        order, ids, counts = [], [], []
        # units that hold a space only in front can be encoded as one text: that space marks where each begins
        for first in range(0, len(joined), 4000):
            group = joined[first : first + 4000]
            size = ends[group] - starts[group]
            stops = np.cumsum(size)
            text = data[np.arange(stops[-1]) + np.repeat(starts[group] - stops + size, size)].tobytes().decode("utf-8", "replace")
            got = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids)
            cuts = np.flatnonzero(self.opens_unit[got])
            if len(cuts) != len(group):
                alone.extend(group.tolist())
                continue
            order.append(group)
            ids.append(got)
            counts.append(np.diff(cuts, append=len(got)))
        units = [data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace") for i in alone]
        for i, unit in zip(alone, self.tokenizer.encode_batch(units, add_special_tokens=False), strict=True):
            order.append([i])
            ids.append(np.array(unit.ids, dtype=np.int64))
            counts.append([len(ids[-1])])
        order, counts = np.concatenate(order), np.concatenate(counts).astype(np.int64)
        at = np.empty(len(new), dtype=np.int64)
        length = np.empty(len(new), dtype=np.int64)
        at[order], length[order] = len(self.pool) + np.cumsum(counts) - counts, counts
        place = np.searchsorted(self.keys, new)
        self.at = np.insert(self.at, place, at)
        self.length = np.insert(self.length, place, length)
        self.keys = np.insert(self.keys, place, new)
        self.pool = np.concatenate([self.pool, np.concatenate(ids).astype(self.dtype)])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
        slot = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return slot, self.keys[slot] == hashes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents of a chunk, one after the other, and the number of ids of each."""
        starts = unit_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, dtype=self.dtype), np.zeros(len(offsets) - 1, dtype=np.int64)
        ends = np.append(starts[1:], len(data))
        distinct, inverse = np.unique(span_hashes(data, starts, ends), return_inverse=True)
        slot, known = self._find(distinct)
        if not known.all():
            missing = ~known[inverse]
            if len(self.keys) + int((~known).sum()) > CACHE_UNITS:
                self._clear()
                missing[:] = True
            self._learn(data, starts[missing], ends[missing], distinct[inverse[missing]])
            slot, _ = self._find(distinct)
        at, length = self.at[slot][inverse].astype(np.int64), self.length[slot][inverse].astype(np.int64)
        stops = np.cumsum(length)
        ids = self.pool[np.arange(stops[-1]) + np.repeat(at - stops + length, length)]
        per_doc = np.bincount(np.searchsorted(offsets, starts, side="right") - 1, weights=length, minlength=len(offsets) - 1)
        return ids, per_doc.astype(np.int64)


@lru_cache(maxsize=1)
def encoder(path: str, plain: bool = False) -> UnitEncoder:
    """One encoder per Python worker."""
    return UnitEncoder(path, plain)
