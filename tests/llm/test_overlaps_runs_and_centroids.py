"""Benchmark overlaps, periodic runs and centroid clustering against brute force, on small invented rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from cityweather.llm import centroids, decontamination, periodic_runs, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _items() -> list[tuple[object, str | None]]:
    """Invented benchmark items: long and short ones, repeated ids and texts, and ones that name nothing."""
    rng = np.random.default_rng(3)
    long = [(i, " ".join(f"w{x}" for x in rng.integers(0, 12, rng.integers(4, 40)))) for i in range(20)]
    return [*long, (20, "Only, three: WORDS"), (21, "été"), (3, "w1 w2 w3 and a second text for the same item"), (22, long[2][1]), (23, None), (24, " . "), (None, "w1 w1 w1")]


def _texts() -> list[str | None]:
    rng = np.random.default_rng(4)
    passages = [t for _, t in _items() if t]
    texts = [None, "", " ,; ", "Only three words", "only three", "l'ÉTÉ été", "x " * 5000 + "only-three-words"]
    for _ in range(60):
        words = [f"w{x}" for x in rng.integers(0, 14, rng.integers(0, 60))]
        words += passages[rng.integers(len(passages))].split()[int(rng.integers(0, 6)) :]
        texts.append("  ".join([*words, *[f"W{x}." for x in rng.integers(0, 14, 20)]]))
    return [*texts, texts[-1]]


def _overlaps(text: str | None, window: int) -> tuple[int, set[int], set[str]]:
    words, hit, found = PLAIN_WORD.findall((text or "").translate(LOWER)), set(), set()
    for name, item in _items():
        parts = PLAIN_WORD.findall((item or "").translate(LOWER))
        size = min(window, len(parts))
        wanted = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size and name is not None else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in wanted:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(words), hit, found


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 60])
def test_benchmark_overlaps_equal_brute_force(spark, block_words):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(_texts())], "doc_id bigint, text string, n_words string").repartition(3)
    items = spark.createDataFrame(_items(), "item_id bigint, text string")
    marked = decontamination.mark_overlaps(docs, items, window=6, block_words=block_words)
    for row in marked.collect():
        words, hit, found = _overlaps(_texts()[row.doc_id], 6)
        spans = list(zip(row.spans[::2], row.spans[1::2], strict=True))
        assert (row.n_words, row.n_hit, row["items"]) == (words, len(hit), sorted(found))
        assert {i for a, b in spans for i in range(a, b)} == hit and all(a < b for a, b in spans)
        assert row.text == _texts()[row.doc_id]


def test_long_passages_are_found_across_pieces(spark):
    words = [f"n{i % 700}" for i in range(2000)]
    docs = spark.createDataFrame([(1, " ".join(words[5:1500]))], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    row = decontamination.mark_overlaps(docs, items).first()
    assert (row.n_hit, row.spans, row["items"]) == (1495, [0, 1495], ["a"])


def test_overlaps_are_cut_out_or_drop_the_text(spark):
    passage = "one two three four five six seven"
    texts = [f"Keep this, please: {passage}. And é this!", f"so {passage}", "nothing here", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, f"zero {passage.upper()}")], "item_id int, text string")
    marked = decontamination.mark_overlaps(docs, items, window=5)
    clean = {r.doc_id: r.text for r in decontamination.remove_overlaps(marked, span_words=5, coverage=0.6).collect()}
    assert clean == {0: "Keep this, please: . And é this!", 2: "nothing here", 3: None}
    kept = decontamination.remove_overlaps(marked, span_words=8, coverage=1.0)
    assert {r.doc_id: r.text for r in kept.collect()} == dict(enumerate(texts))


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            stop = at + period
            smallest = not any(words[start : stop - q] == words[start + q : stop] for q in range(1, period))
            if at > start and stop - start >= max(6, 4 * period) and smallest:
                found.append((start, stop - start, period))
            at += at == start
    return sorted(found)


def _periodic_texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "a\tb a  b\na b a b c", "é " * 40_000]
    for _ in range(80):
        words = rng.integers(0, rng.integers(1, 6), rng.integers(1, 90))
        for _ in range(rng.integers(0, 3)):
            start, period, stop = rng.integers(0, len(words)), rng.integers(1, 12), rng.integers(0, len(words))
            for i in range(start, stop):
                words[i] = words[start + (i - start) % period]
        texts.append(" ".join(f"W{x}" for x in words) + " ")
    return [*texts, texts[-1]]


def test_periodic_runs_equal_brute_force(spark):
    texts = _periodic_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string").repartition(3)
    found = periodic_runs.find_runs(docs)
    rows = {r.doc_id: r for r in found.collect()}
    short = {r.doc_id: r for r in periodic_runs.summarize_runs(found).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else _runs(words)
        assert (rows[i].n_words, [tuple(r) for r in rows[i].runs]) == (len(words), runs)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert rows[i].collapsed == collapsed
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        expected = (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2])
        assert (short[i].n_runs, short[i].start, short[i].length, short[i].period, short[i].exponent_milli) == expected
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert short[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert short[i].collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def _clusters(vectors: dict[int, list[int]], clusters: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres = [vectors[i] for i in first]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for vector in vectors.values():
            members[nearest(vector)[1]].append(vector)
        centres = [[sum(x) // len(members[k]) for x in zip(*members[k], strict=True)] if members[k] else c for k, c in enumerate(centres)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centres


@pytest.mark.parametrize("size", [300, 3])
def test_clusters_equal_brute_force(spark, size):
    rng = np.random.default_rng(6)
    rows = (rng.integers(0, 3, (size, 1)) * 2 + rng.normal(size=(size, 8))).round(3).tolist()
    odd = [None, [], [1.0] * 7, [None, *[1.0] * 7], [float("nan"), *[1.0] * 7], [float("inf"), *[1.0] * 7], [1e300, *[1.0] * 7]]
    table = [(i, v, "extra") for i, v in enumerate([*rows, rows[0], [0.0] * 8, *odd])]
    docs = spark.createDataFrame(table, "vec_id bigint, embedding array<double>, cluster string").repartition(3)
    out = centroids.cluster_vectors(docs, "vec_id", "embedding", dimensions=8, clusters=5, rounds=3, scale=64).collect()
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v, _ in table[: size + 2]}
    expected, centres = _clusters(whole, 5, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in out} == expected
    assert {r.inertia for r in out} == {sum(d for _, d in expected.values())}
    for row in out:
        assert row.cluster_inertia == sum(d for c, d in expected.values() if c == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[row.cluster])).encode()).hexdigest()


def test_intervals_spare_distances():
    rng = np.random.default_rng(7)
    centres = rng.integers(-60, 60, (16, 64))
    rows = centres[rng.integers(0, 16, 2000)] + rng.integers(-9, 10, (2000, 64))
    bounds = np.quantile(rows, np.linspace(0, 1, centroids.CELLS + 1), axis=0, method="nearest").T.astype(np.int64)
    cluster, taken = centroids.nearest(centroids.encode(rows, bounds), rows, centres, centroids.distance_tables(bounds, centres))
    assert (cluster == ((rows[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert taken < 0.1 * 2000 * 16


@pytest.mark.parametrize("text", [None, "", " ", "one", "one two"])
def test_a_text_alone_in_its_partition(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(1, "two")], "item_id bigint, text string")
    words = (text or "").split()
    row = decontamination.mark_overlaps(docs, items).first()
    assert (row.n_words, row.n_hit) == (len(words), words.count("two"))
    assert periodic_runs.find_runs(docs).first().collapsed == " ".join(words)
    assert quality.score_quality(docs).count() == 1


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    some = spark.createDataFrame([(1, "some words")], docs.schema)
    assert decontamination.mark_overlaps(docs, items).count() == 0
    assert [r.n_words for r in decontamination.mark_overlaps(some, items).collect()] == [2]
    assert periodic_runs.summarize_runs(periodic_runs.find_runs(docs)).count() == 0
    assert centroids.cluster_vectors(vectors, "vec_id", "embedding", dimensions=64).count() == 0
