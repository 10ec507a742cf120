"""Jobs that must not depend on a table's depth, layout or size."""

import math

import pytest

from lakekit.operators import ml
from lakekit.plans import registry, runlog


def test_lineage_of_a_long_chain(spark):
    edges = spark.createDataFrame([(f"d{i:03}", [f"d{i + 1:03}"]) for i in range(70)],
                                  "output_dataset string, input_datasets array<string>")
    deepest = runlog.transitive_lineage(edges).where("dataset = 'd000'").agg({"depth": "max"}).first()[0]
    assert deepest == 70


def test_balanced_sample_ignores_the_layout(spark):
    rows = spark.createDataFrame([(i, "yes" if i % 4 else "no") for i in range(600)], "id long, y string")
    draws = [sorted(r.id for r in ml.balanced_sample(rows.repartition(n), "y", "id", 200, seed=3).collect())
             for n in (1, 7)]
    assert draws[0] == draws[1] and len(draws[0]) == 200


def test_imputing_leaves_nan(spark):
    rows = spark.createDataFrame([(1.0,), (None,), (math.nan,)], "x double")
    out = [r.x for r in ml.impute(rows, ["x"], [], {"x": 5.0}).collect()]
    assert out[:2] == [1.0, 5.0] and math.isnan(out[2])


def test_restoring_the_current_version_changes_nothing(spark, sf01):
    current = registry.registry_change_history(spark, sf01).agg({"version": "max"}).first()[0]
    assert registry.registry_restore(spark, sf01, version=current).count() == 0


def test_model_selection_says_when_nothing_finished(spark):
    from pyspark.ml.linalg import Vectors
    rows = spark.createDataFrame([(Vectors.dense([float(i % 7)]), float(i % 2)) for i in range(50)],
                                 ["features", "label"])
    with pytest.raises(TimeoutError):
        ml.select_model(rows, rows, per_model_seconds=0.001)
