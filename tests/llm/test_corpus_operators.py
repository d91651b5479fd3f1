"""Corpus operators against brute force, round trips and held-out labels, on small invented rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cityweather.llm import jaccard_join, katz, language, mixing, near_vectors, packing, quality, sharding, token_files, vector_search
from cityweather.llm.queries import bpe_path, document_records
from cityweather.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> list[str | None]:
    """Invented texts: odd ones, then random ones with near copies."""
    rng = np.random.default_rng(1)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(400)]
    texts = [None, "", "   ", "One", "one", "a b\n c  d", " lead", "日本 語　x", "<|endoftext|> it's 12", "end \t"]
    for _ in range(60):
        words = rng.choice(vocabulary, size=int(rng.integers(20, 90))).tolist()
        texts.append(" ".join(words))
        words[int(rng.integers(len(words)))] = "Changed"
        texts.append(" ".join(words))
    return [*texts, "long " * 30_000 + "end", texts[-1]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(bpe_path())
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in _texts()], add_special_tokens=False)]


def test_packed_sequences_hold_every_token_once(docs, ids):
    placed = packing.place_tokens(packing.tokenize(docs, bpe_path(), end_id=1))
    pieces = packing.cut_pieces(placed, 64, 50_257).toPandas().sort_values(["doc_id", "start"])
    for doc, part in pieces.groupby("doc_id"):
        joined = np.concatenate([np.frombuffer(b, "<u2") for b in part.ids])
        assert joined.tolist() == [*ids[doc], 1]
        assert part.ids_crc32.tolist() == [zlib.crc32(np.frombuffer(b, "<u2").astype("<u4")) for b in part.ids]
    sequences = packing.pack_sequences(placed, 64, 50_257, pad_id=0).toPandas().sort_values("sequence_id")
    total = sum(len(i) + 1 for i in ids)
    assert sequences.sequence_id.tolist() == list(range(-(-total // 64)))
    assert sequences.n_tokens.sum() == total and set(map(len, sequences.ids)) == {128}
    first = pieces[(pieces.sequence_id == 3) & (pieces.offset == 0)].iloc[0]
    assert sequences.ids.iloc[3][: 2 * first.length] == first.ids


def test_special_tokens_may_be_plain_text(spark):
    text = "so <|endoftext|> it ends<|endoftext|>"
    tokenizer = Tokenizer.from_file(bpe_path())
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    for plain in (False, True):
        tokenizer.encode_special_tokens = plain
        row = packing.tokenize(docs, bpe_path(), end_id=0, plain=plain).first()
        assert np.frombuffer(row.ids, "<u2").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    data = token_files.pack_bits(values, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert token_files.unpack_bits(data, 1001, bits).tolist() == values.tolist()


def test_token_files_read_back_in_order(spark, docs, ids):
    manifest = token_files.write_token_files(docs, new_run_dir(spark, "test-tokens"), bpe_path(), end_id=0)
    rows = token_files.read_token_files(manifest).toPandas().sort_values("start")
    assert rows.doc_id.tolist() == list(range(len(ids)))
    assert rows.ids_crc32.tolist() == [zlib.crc32(np.array([*i, 0], "<u4")) for i in ids]
    assert rows.start.tolist() == np.cumsum([0, *[len(i) + 1 for i in ids[:-1]]]).tolist()


def test_shards_move_rows_only_into_the_new_one(spark):
    rows = spark.range(5000).withColumn("id", F.when(F.col("id") % 50 > 0, F.col("id")))
    out = sharding.assign_shards(rows, "id", 7).toPandas()
    assert len(out) == 5000
    assert ((out.grown_shard == out["shard"]) | (out.grown_shard == 7)).all()
    for _, part in out.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert 0.08 < (out.grown_shard == 7).mean() < 0.17


def test_joined_texts_equal_brute_force(docs):
    texts = _texts()
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    label = list(range(len(texts)))
    for _ in range(len(texts)):
        for i, one in enumerate(sets):
            for j in range(i):
                both = len(one & sets[j])
                if one and sets[j] and 100 * both >= 80 * len(one | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
        if all(label[x] == x for x in label):
            break
    out = jaccard_join.link_texts(docs).toPandas().sort_values("doc_id")
    assert out.n_shingles.tolist() == [len(s) for s in sets]
    assert out.component_id.tolist() == label


def test_a_short_text_alone_is_one_ngram(spark):
    docs = spark.createDataFrame([(7, "hello world")], "doc_id bigint, text string").coalesce(1)
    row = jaccard_join.link_texts(docs).first()
    assert (row.doc_id, row.n_shingles, row.component_id) == (7, 1, 7)
    for text in (b"one", b"one two three", b"one two three four"):
        owner, grams = jaccard_join.ngrams(np.frombuffer(text, np.uint8), np.array([0, len(text)]), words=5)
        assert owner.tolist() == [0] and len(grams) == 1


def test_bitmaps_never_overstate_the_difference():
    rng = np.random.default_rng(2)
    for size in (1, 10, 300, 3000):
        one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        two = np.concatenate([one[: size // 2], rng.integers(0, 2**63, size, dtype=np.uint64)])
        apart = len(np.setxor1d(one, two))
        assert jaccard_join.differing_bits(jaccard_join.signature(one), jaccard_join.signature(np.unique(two))) <= apart


@pytest.mark.parametrize("most_frequent", [katz.FREQUENT, 40, 2])
def test_backoff_scores_equal_brute_force(docs, most_frequent):
    texts = [[*WORD.findall((t or "").translate(LOWER)), None] for t in _texts()]
    held = [i % 5 == 2 for i in range(len(texts))]
    counts = Counter(w for t, h in zip(texts, held, strict=True) if not h for w in t)
    total, space = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    out = katz.score_texts(docs, F.col("doc_id") % 5 == 2, most_frequent).toPandas().sort_values("doc_id")
    assert out.held_out.tolist() == held and (out.train_tokens == total).all()
    assert out.n_known.tolist() == [sum(counts[w] > 0 for w in t) for t in texts]
    assert np.allclose(out.base_score, [sum(math.log10((counts[w] + 1) / space) for w in t) for t in texts])
    assert np.isfinite(out.score).all()
    pairs = Counter(p for t, h in zip(texts, held, strict=True) if not h for p in zip([None, *t[:-1]], t, strict=True))
    cut = katz.discounts(np.array([sum(c == r for c in pairs.values()) for r in range(1, 7)], dtype=float))
    kept = {p: c * cut[c - 1] if c <= katz.DISCOUNTED else c - katz.GIVEN_UP for p, c in pairs.items()}
    used, seen = Counter(), Counter()
    for (h, w), c in kept.items():
        used[h] += c / counts[h]
        seen[h] += (counts[w] + 1) / space
    # seen words, and all others through the backoff weight, sum to 1 by construction of alpha
    def log_p(h, w):
        if (h, w) in kept:
            return math.log10(kept[h, w] / counts[h])
        return math.log10(((1 - used[h]) / (1 - seen[h]) if h in used else 1) * (counts[w] + 1) / space)

    assert np.allclose(out.score, [sum(log_p(h, w) for h, w in zip([None, *t[:-1]], t, strict=True)) for t in texts], rtol=1e-5)


def _vectors() -> list[list[float] | None]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 24))
    near = [(c + 0.1 * rng.normal(size=24)).tolist() for c in centres for _ in range(8)]
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None, *[1.0] * 23]]
    return [*near, near[0], near[0], *odd]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(i, v, i % 2 if i % 9 else None) for i, v in enumerate(_vectors())], "vec_id bigint, embedding array<double>, label int")


def test_linked_vectors_equal_brute_force(vectors):
    rows, size = _vectors(), len(_vectors())
    good = [v is not None and None not in v and np.isfinite(v).all() and any(v) and i % 9 > 0 for i, v in enumerate(rows)]
    unit = [np.array(v) / np.linalg.norm(v) if g else None for v, g in zip(rows, good, strict=True)]
    links = [[j for j in range(size) if j != i and good[i] and good[j] and i % 2 == j % 2 and unit[i] @ unit[j] >= 0.93] for i in range(size)]
    label = list(range(size))
    for _ in range(size):
        label = [min([label[i], *[label[j] for j in links[i]]]) for i in range(size)]
    out = near_vectors.link_vectors(vectors, "vec_id", "embedding", "label", cosine=0.93).toPandas().sort_values("vec_id")
    assert out.n_links.tolist() == [len(x) for x in links]
    assert out.component_id.tolist() == label


def test_nearest_vectors_equal_brute_force(vectors):
    rows = {i: np.array(v) for i, v in enumerate(_vectors()) if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    out = vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding", k=5).toPandas()
    for query in [i for i in rows if i % 20 == 0]:
        wanted = sorted((-round(float(rows[query] @ v), 9), i) for i, v in rows.items() if i != query)[:5]
        assert out[out.query_id == query].sort_values("rank").vec_id.tolist() == [i for _, i in wanted]


def test_neighbours_come_from_the_probed_lists(spark):
    rows = np.random.default_rng(8).normal(size=(vector_search.FIT_ROWS + 5000, 16))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(rows)), "embedding": list(rows)}))
    scores = rows[::250] @ rows.T
    scores[np.arange(len(scores)), np.arange(0, len(rows), 250)] = -np.inf
    best = {(250 * i, j) for i, top in enumerate(np.argsort(-scores, axis=1)[:, :20]) for j in top.tolist()}

    def found(recall: float) -> float:
        out = vector_search.search(table, table.where("vec_id % 250 = 0"), "vec_id", "embedding", 20, recall).toPandas()
        assert len(out) == len(best)
        return len(best & set(zip(out.query_id, out.vec_id, strict=True))) / len(best)

    assert found(0.97) > 0.95
    # a single list is not enough here, and nothing else may fill the gap
    assert found(0.0) < 0.7


def test_early_abandoning_keeps_the_best():
    rng = np.random.default_rng(6)
    rows, queries = rng.normal(size=(3000, 64)), rng.normal(size=(40, 64))
    turn = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    left, right = vector_search.scan(queries, rows, np.full(40, -np.inf), turn, 10)
    found = set(zip(left.tolist(), right.tolist(), strict=True))
    best = np.argsort(-(queries @ rows.T), axis=1)[:, :10]
    assert np.mean([(i, j) in found for i in range(40) for j in best[i].tolist()]) > 0.95
    assert len(found) < 40 * 3000 / 2


def test_rates_meet_the_targets(spark):
    rows = [(i, "the hawk " * 40 if i % 4 else "zwei quitten " * 20, "en" if i % 4 else "de") for i in range(400)] + [(900, None, None), (901, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = docs.where("doc_id < 100").select("doc_id", F.col("lang").alias("domain"))
    out = mixing.document_rates(docs, known, {"en": 0.5, "de": 0.5, "fr": 0.3}, key="doc_id").toPandas()
    share = np.stack(out.posterior) * (out.rate * out.tokens).to_numpy()[:, None]
    assert np.allclose(share.sum(0) / out.tokens.sum(), 0.5, atol=1e-3) and (out.rate >= 0).all()
    mixed = mixing.apply_rates(docs.withColumn("rate", F.lit(1.5)), "doc_id")
    assert 500 < mixed.count() < 700 and mixed.columns == docs.columns


def test_tokens_are_words_between_any_white_space(spark):
    texts = ["one two", "one\ntwo\tthree\r\nfour", "  one   two ", " \n", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    known = docs.select("doc_id", F.lit("en").alias("domain"))
    out = mixing.document_rates(docs, known, {"en": 1.0}, key="doc_id").toPandas().sort_values("doc_id")
    assert out.tokens.tolist() == [2, 4, 2, 0, 0, 0]


def test_quality_agrees_with_reviews(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    scores = quality.score_quality(spark.read.parquet(f"{tables}/documents.parquet"))
    rows = scores.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    assert rows[rows.quality == 1].keep.mean() > 0.98
    assert rows[rows.quality == 0].keep.mean() < 0.3


def test_page_language_uses_all_evidence(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("page_id", "url", "html")
    # made up for the test: pages without text, with and without a declared language
    odd = [(-1, "http://x.example.de/", '<html lang="de-AT"><p></p>'), (-2, None, None), (-3, "no address", "<html><script>var x='the';</script>")]
    records = language.page_records(pages.union(spark.createDataFrame(odd, pages.schema)))
    out = language.identify_language(records, "page_id", ["de", "en", "es", "fr"]).toPandas().set_index("page_id")
    assert out.language[-1] == "de" and out.language[[-2, -3]].isna().all()
    real = out[out.index >= 0]
    assert (real.language == real.declared).mean() > 0.97


def test_unlisted_languages_are_not_identified(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang", "source")
    # made up for the test: weather reports in languages outside the list, and a declaration without a text
    foreign = [
        "Il tempo di domani sarà sereno su tutte le regioni del nord, mentre al sud sono previste piogge deboli e venti moderati dalla sera",
        "Het weer van morgen wordt zonnig in het noorden, terwijl er in het zuiden enkele buien worden verwacht en de wind zal toenemen",
        "Jutro na północy kraju będzie słonecznie, a na południu spodziewane są przelotne opady deszczu i umiarkowany wiatr",
        "Завтра на севере страны будет солнечно, а на юге ожидаются небольшие дожди и умеренный ветер",
        "明天北方地区天气晴朗，南方有小雨，傍晚风力逐渐增强。气温保持稳定，只有高山地区会下雪。",
    ]
    odd = [*[(-1 - i, text, None, None) for i, text in enumerate(foreign)], (-10, "", "it", None)]
    records = document_records(docs.union(spark.createDataFrame(odd, docs.schema)))
    out = language.identify_language(records, "doc_id", ["en", "de", "fr", "es"]).toPandas().set_index("doc_id")
    assert out.language[[-1, -2, -3, -4, -5, -10]].isna().all()
    real = out[out.index >= 0]
    assert (real.language == real.declared).mean() > 0.99


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    placed = packing.place_tokens(packing.tokenize(docs, bpe_path(), end_id=1))
    results = [
        packing.cut_pieces(placed, 64, 50_257),
        packing.pack_sequences(placed, 64, 50_257, pad_id=0),
        token_files.read_token_files(token_files.write_token_files(docs, new_run_dir(spark, "test-tokens"), bpe_path(), end_id=0)),
        sharding.assign_shards(docs, "doc_id", 4),
        jaccard_join.link_texts(docs),
        katz.score_texts(docs, F.lit(False)),
        quality.score_quality(docs),
        language.identify_language(docs.selectExpr("doc_id", "text", "lang AS declared", "lang AS host", "lang AS suffix"), "doc_id", ["en", "de"]),
        mixing.document_rates(docs, docs.selectExpr("doc_id", "lang AS domain"), {"en": 1.0}, key="doc_id"),
        near_vectors.link_vectors(vectors, "vec_id", "embedding", "label", cosine=0.93),
        vector_search.search(vectors, vectors, "vec_id", "embedding", k=3),
    ]
    assert [r.count() for r in results] == [0] * len(results)
