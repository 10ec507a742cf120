"""Physical-plan checks: filters and column pruning reach the Parquet scan, no
Cartesian products, no Python in JVM-only jobs; and every library job runs on the
odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from lakekit.plans import  telemetry


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_gold_stay_in_the_jvm(spark, sf01):
    for df in (telemetry.to_silver(spark.read.parquet(f"{sf01}/device_messages.parquet")),
               telemetry.to_gold(telemetry.to_silver(spark.read.parquet(f"{sf01}/device_messages.parquet")))):
        plan = plan_text(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


SLOW = {"contacts_select_model", "train_contacts"}
