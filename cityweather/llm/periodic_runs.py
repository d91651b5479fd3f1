"""Find stretches of text that repeat a block of words over and over, and cut them to one block.

A run is a stretch of words with smallest period q, at least ``REPEATS`` periods and ``MIN_WORDS`` words
long, that no neighbouring word continues. Every word of a run stands in it at least
``REPEATS`` times. So a word that is rarer than that within its segment of text belongs to no run there
and splits the segment. What is left is counted and split again until nothing changes. Of ordinary text
little survives.

Surviving segments are scanned for equal words at a fixed lag. Lags between 2^j and 2^(j+1) are tried only at every 2^(j+1)-th word,
by hashes of 2^j words, since any run with such a period holds one of those anchors together with its
repetition. The work grows with m log m for a segment of m words.

Null and empty texts have no words and no runs. Repeated rows get equal results, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.llm.storage import schema_with
from cityweather.llm.text import lean, mix, span_hashes, text_chunks, word_spans

REPEATS = 4
MIN_WORDS = 6
#: word pairs compared at a time
COMPARED = 1 << 20


def surviving_segments(words: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may belong to runs, and the segment of each."""
    at, segment = np.arange(len(words)), docs
    while len(at):
        _, inverse, count = np.unique(mix(words[at] + mix(segment.astype(np.uint64))), return_inverse=True, return_counts=True)
        kept = count[inverse] >= REPEATS
        if kept.all():
            break
        at, segment = at[kept], segment[kept]
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)) - 1
        long = np.bincount(segment)[segment] >= MIN_WORDS if len(at) else np.zeros(0, dtype=bool)
        at, segment = at[long], segment[long]
    return at, segment


def _equal_words(one: np.ndarray, two: np.ndarray) -> int:
    """How many leading words of both agree."""
    at, block = 0, 64
    while at < len(one):
        differ = np.flatnonzero(one[at : at + block] != two[at : at + block])
        if len(differ):
            return at + int(differ[0])
        at, block = at + block, 2 * block
    return len(one)


def lag_scan(words: np.ndarray, segment: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs within segments of consecutive words, as (start, length, period) in order."""
    runs: list[tuple[int, int, int]] = []
    if not len(words):
        return runs
    opens = np.flatnonzero(np.diff(segment, prepend=-1))
    size = np.diff(opens, append=len(words))
    begin, end = np.repeat(opens, size), np.repeat(opens + size, size)
    covered = np.zeros(len(words), dtype=np.int64)  # where the run with a shorter period that holds a word ends
    grams, width = words, 1
    while REPEATS * width <= size.max():
        anchors = np.flatnonzero(((np.arange(len(words)) - begin) % (2 * width) == 0) & (end - begin >= REPEATS * width))
        anchors = anchors[covered[anchors] < anchors + 3 * width]
        lags = np.arange(width, 2 * width)
        hits = []
        for first in range(0, len(anchors), max(1, COMPARED // width)):
            place = anchors[first : first + max(1, COMPARED // width), None]
            other = place + lags
            stop = other + width
            fits = (stop <= end[place]) & (stop > covered[place])
            i, lag = np.nonzero(fits & (grams[np.minimum(other, len(grams) - 1)] == grams[np.minimum(place, len(grams) - 1)]))
            hits.append(np.stack([lags[lag], place[i, 0]], axis=1))
        found, last = [], (0, 0)
        for period, at in np.unique(np.concatenate(hits), axis=0).tolist() if hits else []:
            if last[0] == period and at + period < last[1]:
                continue
            low, high = int(begin[at]), int(end[at])
            start = at - _equal_words(words[low:at][::-1], words[low + period : at + period][::-1])
            stop = at + period + _equal_words(words[at : high - period], words[at + period : high])
            last = (period, stop)
            if stop - start >= max(MIN_WORDS, REPEATS * period):
                found.append((start, stop - start, period))
        for start, length, _ in found:
            covered[start : start + length] = np.maximum(covered[start : start + length], start + length)
        runs += found
        grams = mix(grams[:-width] * np.uint64(3) + mix(grams[width:])) if len(grams) > width else grams[:0]
        width *= 2
        if not len(grams):
            break
    return sorted(runs)


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start word, length and period of each, in order) and collapsed, for every text.

    ``collapsed`` holds the words joined by single spaces, without those that lie in a run after its first
    period. It is never null.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                size = len(offsets) - 1
                starts, ends, owner = word_spans(data, offsets)
                firsts = np.searchsorted(owner, np.arange(size + 1))
                words = span_hashes(data, starts, ends)
                at, segment = surviving_segments(words, owner)
                runs = np.array(lag_scan(words[at], segment), dtype=np.int64).reshape(-1, 3)
                runs[:, 0] = at[runs[:, 0]]
                dropped = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
                np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)

                # bytes of the kept words, and the one before each but the first of its text as the space between
                later = kept[np.diff(owner[kept], prepend=-1) == 0]
                edge = np.zeros(len(data) + 1, dtype=np.int8)
                edge[starts[kept]] += 1
                edge[ends[kept]] -= 1
                shown = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
                shown[starts[later] - 1] = True
                spaced = data.copy()
                spaced[starts[later] - 1] = 0x20
                stops = np.concatenate([[0], np.cumsum(shown)])[offsets].astype(np.int64)
                text = pa.LargeStringArray.from_buffers(size, pa.py_buffer(stops), pa.py_buffer(spaced[shown]))

                whose = owner[runs[:, 0]]
                parts = [runs[:, 0] - firsts[whose], runs[:, 1], runs[:, 2]]
                row = pa.StructArray.from_arrays([pa.array(p) for p in parts], names=["start", "length", "period"])
                cuts = pa.array(np.searchsorted(whose, np.arange(size + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, size), pa.array(np.diff(firsts)), pa.ListArray.from_arrays(cuts, row), pc.cast(text, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    schema = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(lean(scan), schema_with(docs.schema["doc_id"], schema))


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per text the number of runs, the one with most periods, and checksums of all runs and of the collapsed text.

    Among equals the strongest run is the one that starts first, then the one with the smaller period.
    """
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    best = F.reduce(
        "runs", none, lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
