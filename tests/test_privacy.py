"""Access rules on small made-up grants, and views that follow group membership."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakekit.operators import privacy
from lakekit.plans import activity


def rules(spark):
    # Made up for the test: ann reads through two groups, bob owns a function.
    grants = spark.createDataFrame([
        (1, "GRANT", "SELECT", "sales", "readers"), (2, "GRANT", "SELECT", "costs", "readers"),
        (3, "REVOKE", "SELECT", "costs", "readers"), (4, "GRANT", "USAGE", "shop", "staff"),
        (5, "GRANT", "USAGE", "main", "staff"), (6, "GRANT", "SELECT", "costs", "staff"),
    ], "seq long, action string, privilege string, object string, principal string")
    members = spark.createDataFrame([("ann", "readers"), ("ann", "staff"), ("eve", "readers"), ("eve", "readers")],
                                    "principal string, group string")
    objects = spark.createDataFrame([
        ("sales", "table", "shop", "main", "admin"), ("costs", "view", "shop", "main", None),
        ("tax", "function", "shop", "main", "bob"),
    ], "object string, kind string, schema string, catalog string, owner string")
    return grants, members, objects


def test_report_has_one_row_for_each_grant_or_owner(spark):
    assert {tuple(row) for row in privacy.access_report(*rules(spark)).collect()} == {
        ("readers", "sales", "table", "SELECT", "granted", False, 2),
        ("staff", "costs", "view", "SELECT", "granted", True, 1),
        ("admin", "sales", "table", "SELECT", "owner", True, 0),
        ("bob", "tax", "function", "EXECUTE", "owner", True, 0)}


def test_one_user_combines_the_privileges_of_all_groups(spark):
    def objects(user):
        return {row["object"] for row in privacy.user_access(*rules(spark), user).collect()}
    assert objects("ann") == {"sales", "costs"}
    assert objects("eve") == set()
    assert objects("bob") == {"tax"}


def test_protected_view_follows_later_changes_of_membership(spark, odd):
    vitals = spark.read.parquet(f"{odd}/vitals.parquet")
    name = "members_" + spark.range(1).select(F.expr("substr(uuid(), 1, 8)")).first()[0]
    spark.createDataFrame([("ben", "auditors")], "principal string, group string").write.saveAsTable(name)
    try:
        activity.vitals_protected_view(vitals, spark.table(name), "ann",
                                       cond=F.col("device_id") < 10, view="vitals_for_ann")
        assert spark.table("vitals_for_ann").count() == vitals.count()
        spark.createDataFrame([("ann", "analysts")], "principal string, group string").write.insertInto(name)
        seen = spark.table("vitals_for_ann")
        assert seen.count() == vitals.where("device_id < 10").count() < vitals.count()
        assert seen.where("length(mrn) > 2 and mrn not like '*%'").isEmpty()
    finally:
        spark.sql(f"DROP TABLE {name}")
