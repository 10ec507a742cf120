"""Masking, redaction, row filters and access analysis for a given principal.

These produce filtered data for one principal; they are not a security boundary.
Membership is a (principal, group) relation.  It is looked up whenever a result is
read, so a view follows later changes of the relation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.scalar import mask_keep_last


def is_member(members: DataFrame, principal: str | Column, group: str) -> Column:
    """Whether the principal is in the group, as a subquery that runs with each read."""
    found = members.where((F.col("principal") == principal) & (F.col("group") == group))
    return found.agg(F.count(F.lit(1)) > 0).scalar()


def redact_columns(df: DataFrame, cols: list[str], member: Column, text: str = "REDACTED") -> DataFrame:
    """Members see ``text`` in the text columns ``cols``; others see the real values.
    Aggregate before calling, so groups are formed on the real values."""
    return df.withColumns({c: F.when(member, F.lit(text)).otherwise(F.col(c)) for c in cols})


def restrict_rows(df: DataFrame, cond: Column, member: Column) -> DataFrame:
    """Members see only rows where ``cond`` is true (false or null hides); others see all."""
    return df.where(~member | F.coalesce(cond, F.lit(False)))


def protected_view(df: DataFrame, cond: Column, mask_col: str, member: Column, keep: int = 2,
                   width: int | None = None) -> DataFrame:
    """Row filter and masking together for members; unchanged rows for others."""
    masked = F.when(member, mask_keep_last(mask_col, keep, width)).otherwise(F.col(mask_col))
    return restrict_rows(df, cond, member).withColumn(mask_col, masked)


def held_privileges(grants: DataFrame) -> DataFrame:
    """(principal, privilege, object) still granted: the latest action of each decides."""
    latest = grants.groupBy("principal", "privilege", "object").agg(F.max_by("action", "seq").alias("action"))
    return latest.where(F.upper("action") == "GRANT").select("principal", "privilege", "object")


def _access(held: DataFrame, objects: DataFrame) -> DataFrame:
    usage = held.where(F.col("privilege") == "USAGE")
    on_schema = usage.select("principal", F.col("object").alias("schema"), F.lit(True).alias("_on_schema"))
    on_catalog = usage.select("principal", F.col("object").alias("catalog"), F.lit(True).alias("_on_catalog"))
    securables = objects.where(F.col("kind").isin("table", "view", "function")).withColumn(
        "privilege", F.when(F.col("kind") == "function", "EXECUTE").otherwise("SELECT"))
    granted = (held.join(securables, ["object", "privilege"])
               .join(on_schema, ["principal", "schema"], "left").join(on_catalog, ["principal", "catalog"], "left")
               .select("principal", "object", "kind", "privilege", F.lit("granted").alias("reason"),
                       (F.col("_on_schema").isNotNull() & F.col("_on_catalog").isNotNull()).alias("sufficient")))
    owned = securables.where(F.col("owner").isNotNull()).select(
        F.col("owner").alias("principal"), "object", "kind", "privilege", F.lit("owner").alias("reason"),
        F.lit(True).alias("sufficient"))
    return granted.unionByName(owned).groupBy("principal", "object", "kind", "privilege").agg(
        F.max("reason").alias("reason"), F.max("sufficient").alias("sufficient"))


def access_report(grants: DataFrame, members: DataFrame, objects: DataFrame) -> DataFrame:
    """Which user or group can use which object after a sequence of grants and revokes.

    * ``grants``: (seq, action 'GRANT'/'REVOKE', privilege, object, principal); the
      latest action per (principal, privilege, object) decides.
    * ``members``: (principal, group) for users' groups.
    * ``objects``: (object, kind 'catalog'/'schema'/'table'/'view'/'function',
      schema, catalog, owner).

    A table or view is read with SELECT on it, a function run with EXECUTE; both also
    need USAGE on its schema and catalog.  Privileges are not inherited from parents;
    owners can always use their objects; a view runs as its owner.

    A grant to a group is one row, however many members it has (``member_count``; 0 for
    a user).  ``sufficient`` is false where the grantee lacks USAGE itself, so that its
    members need it from elsewhere; :func:`user_access` settles that for one user.
    """
    sizes = members.groupBy(F.col("group").alias("principal")).agg(F.count_distinct("principal").alias("member_count"))
    return _access(held_privileges(grants), objects).join(sizes, "principal", "left") \
        .withColumn("member_count", F.coalesce("member_count", F.lit(0)))


def user_access(grants: DataFrame, members: DataFrame, objects: DataFrame, user: str) -> DataFrame:
    """The objects one user can use, with the privileges of all groups the user is in."""
    groups = members.where(F.col("principal") == user).select(F.col("group").alias("principal"))
    held = held_privileges(grants)
    own = held.where(F.col("principal") == user).unionByName(held.join(groups, "principal", "left_semi"))
    own = own.select(F.lit(user).alias("principal"), "privilege", "object").distinct()
    return _access(own, objects.withColumn("owner", F.when(F.col("owner") == user, F.col("owner")))) \
        .where("sufficient").select(F.col("principal").alias("user"), "object", "kind", "privilege", "reason")
