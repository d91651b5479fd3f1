"""Hashes of byte spans depend on their contents alone, and hashing keeps no memory of long texts."""

from __future__ import annotations

import numpy as np

from cityweather.llm import text


def test_equal_spans_have_equal_hashes_wherever_they_stand():
    rng = np.random.default_rng(9)
    long = b"x" * (2 * text.WINDOW + 17)
    words = [bytes(rng.integers(97, 100, rng.integers(1, 12), dtype=np.uint8)) for _ in range(150_000)]
    words[7] = words[100_000] = long
    words[100_001] = long[:-1] + b"y"
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    starts, ends, _ = text.word_spans(data, np.array([0, len(data)]))
    hashes = text.span_hashes(data, starts, ends).tolist()
    seen = dict(zip(words, hashes, strict=True))
    assert [seen[w] for w in words] == hashes and len(set(seen.values())) == len(seen)


def test_a_long_text_leaves_no_larger_tables_behind():
    data = np.full(32 << 20, 97, dtype=np.uint8)
    text.span_hashes(data, np.array([0]), np.array([len(data)]))
    assert sum(table.nbytes for table in text._powers()) <= 16 * text.WINDOW
