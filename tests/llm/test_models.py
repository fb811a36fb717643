"""The quality model on labels kept from its training, vector search against all products, and the whole pipeline."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from staysearch.llm import jobs, quality, vector_search
from staysearch.sources.tables import read_table


def test_quality_of_documents_never_learned_from(spark, small):
    scored = jobs.document_quality(spark, small).join(read_table(spark, small, "labels"), "doc_id").where("held_out").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95


def test_quality_of_odd_texts(spark, documents):
    model = quality.fit(np.empty((0, len(quality.FEATURES))), np.empty(0))
    odd = documents([None, "", "x", "y " * 100000])
    assert {r[0] for r in odd.select(model.score(F.col("text"))).collect()} == {0.5}


def test_pairs_explain_what_single_features_cannot():
    rng = np.random.default_rng(4)
    x = np.zeros((4000, len(quality.FEATURES)))
    x[:, :2] = rng.random((4000, 2))
    y = ((x[:, 0] > 0.5) == (x[:, 1] > 0.5)).astype(float)
    assert ((quality.fit(x, y).predict(x) > 0.5) == y).mean() > 0.9


def test_nearest_vectors_are_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(range(0, 2000, 5), np.round(rng.normal(size=(400, 6)) * 2) / 4)]
    odd = [(50_001, None), (50_002, [1.0, None]), (50_003, [float("nan")]), (50_004, [float("inf")]), (None, [9.0]), (0, rows[0][1]), (50_050, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = table.select("vec_id", vector_search.quantize(F.col("embedding")).alias("components"), F.lit(1).alias("rank"))
    found = sorted(tuple(r) for r in vector_search.nearest(vectors, F.col("vec_id") % 50 == 0).collect())
    all_rows = {i: np.floor(256 * np.array(v)) for i, v in rows} | {50_050: np.zeros(6)}
    expected = []
    for q in (i for i in all_rows if i % 50 == 0):
        best = sorted((-int(all_rows[q] @ v), i) for i, v in all_rows.items() if i != q)[:5]
        expected += [(q, n, i, -score) for n, (score, i) in enumerate(best, 1)]
    assert found == sorted(expected)


def test_blocks_below_the_bound_are_skipped(monkeypatch):
    blocks = [(np.arange(i * 10, i * 10 + 10), np.full((10, 2), v)) for i, v in enumerate((5, 1, 9, 2))]
    seen = []
    keep = vector_search._keep_best
    monkeypatch.setattr(vector_search, "_keep_best", lambda *a: (seen.append(a[4][0]), keep(*a)))
    vector_search.search_blocks(blocks, (np.array([99]), np.array([[1, 1]])), 5)
    assert seen == [20]


def test_pipeline_keeps_clean_documents_once(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    tokens = corpus_pipeline.run(spark, tiny)
    assert tokens.count() == tokens.select("doc_id").distinct().count() > 100
