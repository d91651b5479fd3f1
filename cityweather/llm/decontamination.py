"""Find and remove benchmark passages in training texts with a generalised suffix automaton.

The automaton holds all benchmark items as sequences of normalised words. Training texts stream
through it word by word, which gives at each word the longest passage ending there that stands
in some item. Where it reaches ``window`` words, these words are hit; an item
shorter than that counts where it occurs as a whole.

Items are taken in blocks of about ``BLOCK_WORDS`` words, each with an automaton of its own and a
pass over the texts, so memory does not grow with the benchmark. Words that stand in no item,
and pairs of neighbours that do not, cut the texts into stretches first; only
stretches as long as a window enter the automaton, all of a chunk side by side.

Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z are lower-cased.
Null and empty texts have no words. Items without words or without an id name nothing and are
left out. Repeated rows are treated alike, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityweather.llm.storage import schema_with, stored
from cityweather.llm.text import LOWER, lean, span_hashes, text_chunks, word_spans

#: words of benchmark items held in one automaton
BLOCK_WORDS = 200_000
#: words of a stretch that enter the automaton at a time, next to the overlap of one window
PIECE = 256

BETWEEN = np.ones(256, dtype=bool)
BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass
class Automaton:
    """A suffix automaton as arrays, with the items that own each window."""

    words: np.ndarray  # sorted hashes; a word's number is its place
    pairs: np.ndarray  # sorted numbers of neighbouring words, as first * len(words) + second
    moves: np.ndarray  # sorted transitions, as state * len(words) + word
    to: np.ndarray
    link: np.ndarray
    length: np.ndarray
    window_state: np.ndarray  # per state, the one that holds its last ``window`` words, or 0
    short_state: np.ndarray  # per state, the nearest one on its suffix path that is a whole short item, or 0
    owner_start: np.ndarray  # per state, its items in ``owners``
    owners: np.ndarray
    names: list[str]
    window: int
    shortest: int


def _suffix_states(texts: list[list[int]]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Transitions, suffix links and longest lengths of the states of all passages of ``texts``."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]

    def state(size: int, copied: dict[int, int], suffix: int) -> int:
        moves.append(copied)
        length.append(size)
        link.append(suffix)
        return len(link) - 1

    def reached(last: int, word: int) -> int:
        """The state of exactly the passage that ``word`` adds to ``last``; split off if it shares one with longer passages."""
        found = moves[last][word]
        if length[found] == length[last] + 1:
            return found
        split = state(length[last] + 1, dict(moves[found]), link[found])
        link[found] = split
        while last >= 0 and moves[last].get(word) == found:
            moves[last][word] = split
            last = link[last]
        return split

    for text in texts:
        last = 0
        for word in text:
            if word in moves[last]:
                last = reached(last, word)
                continue
            new, above = state(length[last] + 1, {}, 0), last
            while above >= 0 and word not in moves[above]:
                moves[above][word] = new
                above = link[above]
            if above >= 0:
                link[new] = reached(above, word)
            last = new
    return moves, link, length


def build(items: list[tuple[str, np.ndarray]], window: int) -> Automaton:
    """The automaton of (item id, word hashes) pairs."""
    words = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *[hashes for _, hashes in items]]))
    size = len(words)
    texts = [np.searchsorted(words, hashes).tolist() for _, hashes in items]
    names = sorted({name for name, _ in items})
    number = {name: i for i, name in enumerate(names)}
    moves, link, length = _suffix_states(texts)

    window_state = [0] * len(link)
    for start in sorted(range(1, len(link)), key=length.__getitem__):
        above = link[start]
        window_state[start] = 0 if length[start] < window else start if length[above] < window else window_state[above]
    owned: set[tuple[int, int]] = set()
    short = set()
    for (name, _), text in zip(items, texts, strict=True):
        at = 0
        for word in text:
            at = moves[at][word]
            if window_state[at]:
                owned.add((window_state[at], number[name]))
        if len(text) < window:
            short.add(at)
            owned.add((at, number[name]))
    short_state = [0] * len(link)
    for start in sorted(range(1, len(link)), key=length.__getitem__):
        short_state[start] = start if start in short else short_state[link[start]]

    pairs = np.array(sorted({a * size + b for text in texts for a, b in zip(text, text[1:], strict=False)}), dtype=np.int64)
    steps = sorted((state * size + word, to) for state, row in enumerate(moves) for word, to in row.items())
    table = np.array(sorted(owned), dtype=np.int64).reshape(-1, 2)
    return Automaton(
        words=words,
        pairs=pairs,
        moves=np.array([key for key, _ in steps], dtype=np.int64),
        to=np.array([to for _, to in steps], dtype=np.int32),
        link=np.array(link, dtype=np.int32),
        length=np.array(length, dtype=np.int32),
        window_state=np.array(window_state, dtype=np.int32),
        short_state=np.array(short_state, dtype=np.int32),
        owner_start=np.searchsorted(table[:, 0], np.arange(len(link) + 1)),
        owners=table[:, 1],
        names=names,
        window=window,
        shortest=min([window, *map(len, texts)]),
    )


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value among sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def occurrences(model: Automaton, hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a window or a whole short item ends: (word, state)."""
    number, known = _found(model.words, hashes)
    joined = np.zeros(len(hashes), dtype=bool)
    second = np.flatnonzero(known[1:] & known[:-1] & (docs[1:] == docs[:-1])) + 1
    joined[second] = _found(model.pairs, number[second - 1] * len(model.words) + number[second])[1]
    begins = np.flatnonzero(known & ~joined)
    # a stretch ends before the next one, or before the next unknown word
    stops = np.flatnonzero(np.append(~joined, True))
    sizes = stops[np.searchsorted(stops, begins, side="right")] - begins
    long = sizes >= model.shortest
    begins, sizes = begins[long], sizes[long]
    # pieces of long stretches overlap by a window less one word, so that each window lies whole in one of them
    pieces = -(-sizes // PIECE)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins, ends = np.repeat(begins, pieces) + part * PIECE, np.repeat(begins + sizes, pieces)
    sizes = np.minimum(ends - begins, PIECE + model.window - 1)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]

    state, matched = np.zeros(len(begins), dtype=np.int64), np.zeros(len(begins), dtype=np.int64)
    places, states = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for step in range(int(sizes[0]) if len(sizes) else 0):
        lanes = int(np.searchsorted(-sizes, -step))
        at = begins[:lanes] + step
        word = number[at]
        todo = np.arange(lanes)
        while len(todo):
            place, moved = _found(model.moves, state[todo] * len(model.words) + word[todo])
            done = todo[moved]
            state[done] = model.to[place[moved]]
            matched[done] += 1
            todo = todo[~moved]
            state[todo] = model.link[state[todo]]
            matched[todo] = model.length[state[todo]]
        full = np.flatnonzero(matched[:lanes] >= model.window)
        places.append(at[full])
        states.append(model.window_state[state[full]].astype(np.int64))
        lane, short = np.arange(lanes), model.short_state[state[:lanes]].astype(np.int64)
        while short.any():
            lane, short = lane[short > 0], short[short > 0]
            whole = matched[lane] >= model.length[short]
            places.append(at[lane[whole]])
            states.append(short[whole])
            short = model.short_state[model.link[short]].astype(np.int64)
    return np.concatenate(places), np.concatenate(states)


def _lists(rows: np.ndarray, values: pa.Array, size: int) -> pa.Array:
    """A list column of ``size`` rows from values ordered by row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(size + 1)), pa.int32()), values)


def _block(items: DataFrame, window: int) -> Automaton:
    """The automaton of one block of items."""
    table = items.toArrow()
    names = table["item"].to_pylist()
    texts: list[tuple[str, np.ndarray]] = []
    for column in table["text"].chunks:
        for _, data, offsets in text_chunks(column):
            starts, ends, docs = word_spans(data, offsets, BETWEEN)
            cuts = np.searchsorted(docs, np.arange(len(offsets)))
            hashes = span_hashes(LOWER[data], starts, ends)
            texts += [(names[len(texts) + i], hashes[a:b]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
    return build([(name, hashes) for name, hashes in texts if len(hashes)], window)


def mark_overlaps(
    docs: DataFrame, items: DataFrame, window: int = 10, with_text: bool = True, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Benchmark passages in every text: doc_id, text, n_words, n_hit, spans and items.

    ``items`` has the columns item_id and text. ``spans`` are the (first, last + 1) numbers of hit words,
    one after the other; ``items`` in the result are the ids of all items with a window in the text.
    Without ``with_text``, the text is null in the result.
    """

    def scan(model: Automaton, keep_text: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, data, offsets in text_chunks(batch.column(1)):
                    size = len(offsets) - 1
                    starts, _, owner = spans = word_spans(data, offsets, BETWEEN)
                    place, state = occurrences(model, span_hashes(LOWER[data], *spans[:2]), owner)
                    firsts = np.searchsorted(owner, np.arange(size + 1))
                    # hits are the stretches between edges of +1 and -1: those found here, and those of earlier blocks
                    edge = np.zeros(len(starts) + 1, dtype=np.int64)
                    np.add.at(edge, place + 1 - np.minimum(model.length[state], model.window), 1)
                    np.add.at(edge, place + 1, -1)
                    earlier = batch.column(4).slice(first, size)
                    known = earlier.flatten().to_numpy().reshape(-1, 2) + np.repeat(firsts[:-1], earlier.value_lengths().to_numpy() // 2)[:, None]
                    np.add.at(edge, known[:, 0], 1)
                    np.add.at(edge, known[:, 1], -1)
                    hit = np.cumsum(edge[:-1]) > 0
                    opens = np.flatnonzero(hit & ~(np.append(False, hit[:-1]) & (np.diff(owner, prepend=-1) == 0)))
                    closes = np.flatnonzero(hit & ~(np.append(hit[1:], False) & (np.diff(owner, append=size) == 0)))
                    edges = np.stack([opens, closes + 1], axis=1) - firsts[owner[opens]][:, None]

                    found = np.unique(np.stack([owner[place], state], axis=1), axis=0)
                    begin, end = model.owner_start[found[:, 1]], model.owner_start[found[:, 1] + 1]
                    owned = end - begin
                    item = model.owners[np.arange(owned.sum()) + np.repeat(end - np.cumsum(owned), owned)]
                    named = np.unique(np.stack([np.repeat(found[:, 0], owned), item], axis=1), axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(first, size),
                            batch.column(1).slice(first, size) if keep_text else pa.nulls(size, pa.string()),
                            pa.array(np.diff(firsts)),
                            pa.array(np.bincount(owner[hit], minlength=size)),
                            _lists(np.repeat(owner[opens], 2), pa.array(edges.ravel()), size),
                            _lists(named[:, 0], pa.array([model.names[i] for i in named[:, 1]], pa.string()), size),
                            batch.column(6).slice(first, size),
                        ],
                        names=["doc_id", "text", "n_words", "n_hit", "spans", "found", "items"],
                    )

        return run

    rest = "text string, n_words bigint, n_hit bigint, spans array<bigint>, found array<string>, items array<string>"
    schema = schema_with(docs.schema["doc_id"], rest)
    start = {"n_words": F.lit(0), "n_hit": F.lit(0), "spans": F.array(), "found": F.array(), "items": F.array()}
    marked = docs.select("doc_id", F.col("text").cast("string"), *[v.cast(schema[k].dataType).alias(k) for k, v in start.items()])
    items = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string")).dropna().distinct()
    # a word and its separator take at least two bytes
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (2 * block_words)))
    for block in range(blocks):
        model = _block(items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), window)
        last = block == blocks - 1
        marked = marked.mapInArrow(lean(scan(model, with_text or not last)), schema).withColumn("items", F.concat("items", "found"))
        marked = marked if last else stored(marked, "overlaps")
    return marked.select("doc_id", "text", "n_words", "n_hit", "spans", F.array_sort("items").alias("items"))


def remove_overlaps(marked: DataFrame, span_words: int = 10, coverage: float = 0.5) -> DataFrame:
    """Texts of :func:`mark_overlaps` without their benchmark passages: doc_id and text.

    Hit stretches of at least ``span_words`` words are cut out, from their first word to the last. Documents of
    which more than the share ``coverage`` of words is hit are dropped whole.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                size = len(offsets) - 1
                starts, ends, owner = word_spans(data, offsets, BETWEEN)
                column = batch.column(2).slice(first, size)
                spans = column.flatten().to_numpy().reshape(-1, 2)
                firsts = np.searchsorted(owner, np.arange(size))
                spans = (spans + np.repeat(firsts, column.value_lengths().to_numpy() // 2)[:, None])[spans[:, 1] - spans[:, 0] >= span_words]
                edge = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(edge, starts[spans[:, 0]], 1)
                np.add.at(edge, ends[spans[:, 1] - 1], -1)
                kept = np.cumsum(edge[:-1]) == 0
                stops = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int64)
                text = pa.LargeStringArray.from_buffers(size, pa.py_buffer(stops), pa.py_buffer(data[kept])).cast(pa.string())
                text = pc.if_else(batch.column(1).slice(first, size).is_null(), pa.scalar(None, pa.string()), text)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, size), text], names=["doc_id", "text"])

    clean = marked.where(F.col("n_hit") <= F.col("n_words") * F.lit(coverage)).select("doc_id", "text", "spans")
    return clean.mapInArrow(lean(cut), schema_with(marked.schema["doc_id"], "text string"))
