"""ML preparation against Python references, sampling and split properties,
model laws on held-out rows, and vector statistics against NumPy."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lakekit.operators import ml
from lakekit.operators.compare import multiset_equal
from lakekit.plans import ml as mlplan
from lakekit.session import work_dir


def test_stable_split_matches_hashlib(spark, odd):
    rows = mlplan.contacts_stable_split(spark, odd).collect()
    for r in rows:
        h = int.from_bytes(hashlib.sha1(str(r["contact_id"]).encode()).digest(), "big") % (2 ** 27)
        p = h * 100 / (2 ** 27 - 1)
        want = "validation" if p < 10 else "test" if p < 20 else "train"
        assert r["split"] == want


def test_split_never_moves_when_rows_are_added(spark, sf01):
    df = spark.read.parquet(f"{sf01}/campaign_contacts.parquet")
    half = df.where(F.col("contact_id") % 2 == 0)
    a = ml.stable_split(half, "contact_id").select("contact_id", "split")
    b = ml.stable_split(df, "contact_id").select("contact_id", "split")
    assert a.join(b, "contact_id").where(a["split"] != b["split"]).count() == 0


def test_inject_missing_rate_and_reproducible(spark, sf01):
    df = spark.read.parquet(f"{sf01}/campaign_contacts.parquet").dropDuplicates(["contact_id"])
    feats = mlplan.feature_columns(df)
    out = ml.inject_missing(df, "contact_id", feats, 0.75, seed=3)
    again = ml.inject_missing(df, "contact_id", feats, 0.75, seed=3)
    assert multiset_equal(out, again)
    nulls_before = df.select(*[F.col(c).isNull().cast("int").alias(c) for c in feats])
    nulls_after = out.select(*[F.col(c).isNull().cast("int").alias(c) for c in feats])
    total_before = nulls_before.agg(*[F.sum(c) for c in feats]).first()
    total_after = nulls_after.agg(*[F.sum(c) for c in feats]).first()
    added = sum(total_after) - sum(total_before)
    n = df.count()
    assert abs(added / n - 0.75) < 0.06  # a few hundred ids: sampling noise


def test_impute_fills_mean_and_mode(spark, odd):
    conformed = mlplan.contacts_conform_features(spark, odd)
    out = mlplan.contacts_impute(spark, odd)
    for c in mlplan.NUMERIC + mlplan.TEXT:
        assert out.where(F.col(c).isNull()).count() == 0
    mean_age = conformed.agg(F.avg("age")).first()[0]
    filled = out.join(conformed.where(F.col("age").isNull()).select("contact_id").distinct(), "contact_id")
    assert all(abs(r["age"] - mean_age) < 1e-9 for r in filled.select("age").collect())


def test_encoding_slots(spark, sf01):
    out = mlplan.contacts_encode_features(spark, sf01)
    first = out.first()
    assert len(first["slot_names"]) == first["features"].size
    imputed = mlplan.contacts_impute(spark, sf01)
    levels = ml.text_levels(imputed, mlplan.TEXT)
    expected = len(mlplan.NUMERIC) + sum(1 if n == 2 else n for n in levels.values())
    assert first["features"].size == expected


def test_balanced_sample_shares(spark, sf01):
    out = mlplan.contacts_balanced_sample(spark, sf01, n=10_000, seed=5)
    assert out.count() == 10_000
    assert out.select("draw").distinct().count() == 10_000
    shares = {r["y"]: r["count"] / 10_000 for r in out.groupBy("y").count().collect()}
    assert all(abs(s - 1 / len(shares)) <= 0.02 for s in shares.values())
    again = mlplan.contacts_balanced_sample(spark, sf01, n=10_000, seed=5)
    assert multiset_equal(out, again)
    everything = mlplan.contacts_balanced_sample(spark, sf01, n=-1)
    base = spark.read.parquet(f"{sf01}/campaign_contacts.parquet").where(F.col("y").isNotNull())
    assert everything.count() == base.count()
    assert everything.select("draw").distinct().count() == base.count()


def test_vector_summary_matches_numpy(spark, odd):
    got = mlplan.embeddings_vector_summary(spark, odd, bins=7).first()
    vals = np.array([v for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
                     if r["embedding"] is not None for v in r["embedding"] if v is not None], dtype=np.float32)
    vals = vals.astype(np.float64)
    assert got["n"] == len(vals)
    assert abs(got["mean"] - vals.mean()) < 1e-6 and abs(got["stddev"] - vals.std()) < 1e-6
    assert sum(got["histogram"]) == len(vals)
    edges = np.linspace(vals.min(), vals.max(), 8)
    hist, _ = np.histogram(vals, bins=edges)
    assert abs(int(hist.sum()) - sum(got["histogram"])) == 0


def test_softmax_learns_argmax_label(spark, sf01):
    out = mlplan.embeddings_softmax_classifier(spark, sf01)
    acc = out.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= 0.8
    assert all(abs(sum(r["probabilities"]) - 1) < 1e-6 for r in out.collect())


def test_contacts_model_beats_baselines(spark, sf01):
    board = mlplan.contacts_select_model(spark, sf01).collect()
    assert board[0]["rank"] == 1 and board[0]["weighted_auc"] >= 0.75
    m = mlplan.contacts_classification_metrics(spark, sf01).first()
    scored = mlplan.contacts_score_batch(spark, sf01)
    test = ml.stable_split(scored, "contact_id").where(F.col("split") == "test")
    majority = test.groupBy("y").count().agg(F.max("count")).first()[0] / test.count()
    assert m["rows"] == test.count()
    assert m["accuracy"] >= majority - 1e-9
    assert m["weighted_auc"] >= 0.75


def test_feature_importance_law(spark, sf01):
    imp = mlplan.contacts_feature_importance(spark, sf01).collect()
    enc = {r["feature"]: r["importance"] for r in imp if r["level"] == "encoded"}
    raw = {r["feature"]: r["importance"] for r in imp if r["level"] == "raw"}
    for feat, total in raw.items():
        parts = [v for k, v in enc.items() if k == feat or k.startswith(feat + "=")]
        assert abs(sum(parts) - total) < 1e-9
    assert all(v >= 0 for v in enc.values())


def test_linear_importance_against_numpy(spark):
    # Made up for the test: three rows, two slots.
    df = spark.createDataFrame([(1.0, 0.0), (3.0, 1.0), (5.0, 1.0)], "a double, b double")
    from pyspark.ml.feature import VectorAssembler
    enc = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    got = {r["feature"]: r["importance"] for r in
           ml.linear_importance(enc, [2.0, -1.0], ["a", "b=x"]).where("level = 'encoded'").collect()}
    x = np.array([[1, 0], [3, 1], [5, 1]], dtype=float)
    want = np.abs(np.array([2.0, -1.0]) * (x - x.mean(axis=0))).mean(axis=0)
    assert abs(got["a"] - want[0]) < 1e-12 and abs(got["b=x"] - want[1]) < 1e-12


def test_scored_probabilities_are_probabilities(spark, sf01):
    scored = mlplan.contacts_score_batch(spark, sf01)
    bad = scored.where((F.col("probability_yes") < 0) | (F.col("probability_yes") > 1)).count()
    assert bad == 0
    enc = mlplan.contacts_encode_features(spark, sf01)
    assert enc.select(vector_to_array("features")).count() == scored.count()


def test_flags_are_zero_for_unseen_and_missing_values(spark):
    rows = spark.createDataFrame([("no",), ("yes",)], "answer string")  # made up for the test
    model = ml.encoding_pipeline([], ["answer"], {"answer": 2}, keep_unseen=True).fit(rows)
    more = rows.unionByName(spark.createDataFrame([("perhaps",), (None,)], "answer string"))
    got = {r["answer"]: r["features"][0] for r in model.transform(more).collect()}
    assert got == {"no": 0.0, "yes": 1.0, "perhaps": 0.0, None: 0.0}


def test_refreshed_vectors_cover_every_item(spark):
    # Made up for the test: a valid, a missing and a corrupt entry, one item without
    # content, and one whose new vector has the wrong length.
    items = spark.createDataFrame([(1, [1.0, 1.0]), (2, [2.0, 2.0]), (2, [2.0, 2.0]), (3, [3.0, 3.0]), (4, None),
                                   (5, [5.0])], "vec_id long, embedding array<float>")
    path = work_dir(spark, "test-vectors")
    spark.createDataFrame([(1, "m", [9.0, 9.0]), (3, "m", [9.0]), (2, "other", [7.0, 7.0])],
                          "vec_id long, model_id string, vector array<float>").write.parquet(path)

    def refresh():
        out = mlplan.refresh_embeddings(items, spark.read.parquet(path), "m", 2, lambda content: content, path)
        return {r["vec_id"]: (r["vector"], r["computed"]) for r in out.collect()}, out.count()
    assert refresh() == ({1: ([9.0, 9.0], False), 2: ([2.0, 2.0], True), 3: ([3.0, 3.0], True), 4: (None, True),
                          5: ([5.0], True)}, 5)
    assert spark.read.parquet(path).count() == 5
    assert [i for i, (_, computed) in sorted(refresh()[0].items()) if computed] == [4, 5]


def test_training_rows_use_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(1000, numPartitions=1)
    for per_task, tasks in ((1000, 1), (999, cores), (10, max(100, cores))):
        spread = mlplan.spread_rows(rows, "id", per_task)
        assert spread.rdd.getNumPartitions() == tasks and spread.distinct().count() == 1000


def test_errors_are_counted_on_stored_scores(spark, sf01):
    out = mlplan.contacts_error_analysis(spark, sf01)
    assert out.inputFiles() and all("/contacts-scored-" in path for path in out.inputFiles())
    assert out.agg(F.sum("row_count")).first()[0] == spark.read.parquet(f"{sf01}/campaign_contacts.parquet").count()
