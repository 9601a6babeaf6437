"""The classifier chain, the vector searches and the token totals."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.conftest import words
from trailcount.llm import inner_products, jobs, nearest_codes, toxicity
from trailcount.llm.tables import saved
from trailcount.llm.token_totals import TokenTotals
from trailcount.sinks import new_run_folder


def test_chain_finds_held_out_texts(spark, odd_docs, no_docs):
    # Made-up texts: "zork" and "blarg" stand for toxic words.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text, bad, rude = words(rng, 60), i % 3 == 0, i % 4 == 0
        text += " junk!" * bad + rng.choice([" Zork.", " blarg"]) * rude
        rows.append((i, text, int(not bad), int(rude)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = table.where("doc_id < 400").select("doc_id", "quality", "toxic").unionByName(
        spark.createDataFrame([(None, 1, 1), (401, None, 1)], "doc_id long, quality int, toxic int"))
    chain = toxicity.train(table.select("doc_id", "text"), labels, ["quality", "toxic"])
    found = chain.score(table.where("doc_id >= 400")).collect()
    assert all((r.scores[1] >= 0.5) == bool(r.row.toxic) for r in found)
    assert all((r.scores[0] >= 0.5) == bool(r.row.quality) for r in found)
    assert chain.score(odd_docs).count() == odd_docs.count()
    assert chain.score(no_docs).count() == 0
    untrained = toxicity.train(no_docs, labels, ["quality", "toxic"])
    assert {tuple(r.scores) for r in untrained.score(odd_docs).collect()} == {(0.5, 0.5)}


def test_labelled_texts_are_fetched_without_shuffling_the_corpus(spark, odd_docs, monkeypatch):
    plans = []

    def note(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, name)

    monkeypatch.setattr(toxicity, "saved", note)
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(9)], "doc_id long, quality int, toxic int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        toxicity.train(odd_docs, labels, ["quality", "toxic"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_words_of_one_category_do_not_push_out_those_of_another(spark):
    # Made-up texts: 20 words tell quality without fail, and "zork" tells the toxic ones apart less surely.
    rows = []
    for i in range(400):
        good, rude = i % 2, i % 5 == 0
        marks = [f"{'fine' if good else 'junk'}{k}" for k in range(10)]
        rows.append((i, " ".join([*marks, "zork" if rude else "calm" if i % 7 else "zork"]), good, int(rude)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    chain = toxicity.train(table.select("doc_id", "text"), table.drop("text"), ["quality", "toxic"], max_words=8)
    assert [len(own) for own in chain.telling] == [8, 2]
    assert chain.of(b"fine0 fine1 zork")[1] > 0.5 > chain.of(b"fine0 fine1 calm")[1]


def test_without_labels_no_document_is_toxic(spark, odd_docs):
    folder = new_run_folder(spark, "unlabelled")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, odd_docs, folder).count() == odd_docs.count()
    assert jobs.toxicity_scores(spark, folder).where("not is_toxic").count() == odd_docs.count()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    v = rng.standard_normal((900, 24)) * rng.uniform(0.1, 3, (900, 1))
    v[200:300] = v[0]
    rows = [(i, x.tolist(), "extra") for i, x in enumerate(v)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    return v, spark.createDataFrame(rows + [(1000 + 10 * i, x, "odd") for i, x in enumerate(odd)],
                                    "vec_id long, embedding array<double>, id string")


def _hits(found) -> dict[int, list]:
    hits: dict[int, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        hits.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return hits


def test_nearest_vectors_against_all_distances(vectors):
    v, table = vectors
    hits = _hits(nearest_codes.nearest(table, "id % 10 = 0"))
    right = 0
    for q in range(0, 900, 10):
        distance = np.sqrt(((v - v[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(900), distance)) if i != q][:10]
        right += len({i for i, _ in hits[q]} & set(best))
        assert all(score == distance[i] for i, score in hits[q])
    assert len(hits) == 90 and right >= 0.9 * 900


def test_top_products_are_exact(vectors):
    v, table = vectors
    whole = np.floor(256 * np.vstack([v, np.zeros(24)])).astype(int)
    ids = np.append(np.arange(900), 1020)
    hits = _hits(inner_products.top_products(table, "id % 10 = 0"))
    assert len(hits) == 91
    for q in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        assert hits[ids[q]] == [(ids[i], score[i]) for i in best]


def test_rows_with_one_id_are_neighbours(spark, monkeypatch):
    # Small blocks of queries give the same result as one.
    monkeypatch.setattr("trailcount.llm.vectors.QUERY_BLOCK", 4)
    v = np.random.default_rng(3).integers(-5, 6, (60, 8)) / 4
    ids = np.arange(60) // 2
    table = spark.createDataFrame([(int(i), x.tolist()) for i, x in zip(ids, v)], "vec_id long, embedding array<double>")
    near, top = [], []
    for q in np.flatnonzero(ids % 3 == 0):
        others = np.arange(60) != q
        distance, product = np.sqrt(((v - v[q]) ** 2).sum(1)), np.floor(256 * v) @ np.floor(256 * v[q])
        for found, key, k in ((near, distance, 10), (top, -product, 5)):
            order = np.lexsort((ids[others], key[others]))[:k]
            found += [(ids[q], rank, ids[others][i], abs(key[others][i])) for rank, i in enumerate(order, 1)]
    got = nearest_codes.nearest(table, "id % 3 = 0", error_width=50.0)
    assert sorted(map(tuple, got.collect())) == sorted(near)
    got = inner_products.top_products(table, "id % 3 = 0").selectExpr("query_id", "rank", "vec_id", "abs(score)")
    assert sorted(map(tuple, got.collect())) == sorted(top)


def test_searches_over_no_vectors(vectors):
    none = vectors[1].where("vec_id < 0")
    assert nearest_codes.nearest(none, "id = 0").count() == 0
    assert inner_products.top_products(none, "id = 0").count() == 0


def test_totals_follow_changes_and_ignore_repeated_commits(spark):
    schema = "source string, lang string, tokenizer string, tokens_before long, tokens_after long"
    totals = TokenTotals(spark, new_run_folder(spark, "totals"))
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "de", "v1", None, 7)],
                                  schema)
    second = spark.createDataFrame([("a", "en", "v1", 10, 4), ("a", "en", "v1", 5, None), (None, "de", "v1", 7, None),
                                    ("a", "en", "v2", None, 6)], schema)
    assert totals.commit("one", first) and not totals.commit("one", first)
    assert totals.commit("two", second) and not totals.commit("two", first)
    assert totals.commit("three", first.limit(0))
    got = {tuple(r) for r in totals.totals(["one", "two", "three", "not there"]).collect()}
    assert got == {("a", "en", "v1", 1, 4), ("a", "en", "v2", 1, 6)}
    assert totals.totals([]).count() == 0
