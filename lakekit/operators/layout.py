"""File layout of written tables: listing and sizes, compaction, clustering, and
the files of a history that are still in use.

Sizes come from a distributed listing (``binaryFile`` without content); the only
values brought to the driver are a few totals used to choose file counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.scalar import row_hash
from lakekit.sources.files import scan_binary

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def file_listing(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """(path, length, modificationTime) of every data file below ``path``."""
    return scan_binary(spark, path, glob=glob, recursive=True, with_content=False)


def layout_report(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """File count and size statistics of a table folder, in one aggregation."""
    return file_listing(spark, path).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_bytes"),
        F.min("length").alias("min_bytes"),
        F.max("length").alias("max_bytes"),
        F.avg("length").alias("avg_bytes"),
    ).select(F.lit(table or path).alias("table"), "*")


def total_bytes(spark: SparkSession, path: str) -> int:
    return int(file_listing(spark, path).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def compact_files(spark: SparkSession, src: str, dst: str, target_bytes: int = DEFAULT_TARGET_BYTES,
                  fmt: str = "parquet") -> DataFrame:
    """Rewrites many small files as ``ceil(total / target)`` files with the same rows.

    ``coalesce`` merges neighbouring input splits without a shuffle, so each
    writing task streams about ``target_bytes`` of input into one file.  The
    output goes to a new location; the input is never overwritten.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction must write to a new location")
    n = max(1, math.ceil(total_bytes(spark, src) / target_bytes))
    spark.read.format(fmt).load(src).coalesce(n).write.format(fmt).save(dst)
    return spark.read.format(fmt).load(dst)


def cluster_files(df: DataFrame, dst: str, cols: list[str], target_bytes: int = DEFAULT_TARGET_BYTES,
                  size_hint_bytes: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Rewrites rows so equal and nearby values of ``cols`` share files.

    Rows are range-partitioned on the clustering columns (sampled boundaries,
    nulls first) and sorted within each file, so each file covers a narrow,
    mostly disjoint value range and Parquet min/max statistics let readers skip
    files when filtering on those columns.
    """
    spark = df.sparkSession
    n = spark.sparkContext.defaultParallelism
    if size_hint_bytes:
        n = max(1, math.ceil(size_hint_bytes / target_bytes))
    order = [F.col(c).asc_nulls_first() for c in cols]
    # A row hash after the clustering columns lets the range boundaries split a
    # value that alone exceeds a file (a hot key) across consecutive files.
    tie = row_hash(df)
    df.repartitionByRange(n, *order, tie).sortWithinPartitions(*order).write.format(fmt).save(dst)
    return spark.read.format(fmt).load(dst)


def two_way_files(df: DataFrame, dst: str, first: str, second: str, files: int = 64,
                  target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Writes at most ``files`` files such that a value of either column is in few of them.

    The rows are cut into slices of about equal size along the first column, and each slice
    is cut in the same way along the second.  A value of one column is then in about the
    square root of all files.  The other column and a row hash come next in each order, so
    that a value with very many rows is spread too.  ``df`` should be a stored table, as the
    cuts come from a sample that is read first.
    """
    if files < 1:
        raise ValueError("at least one file is needed")
    spark, slices = df.sparkSession, math.isqrt(files)
    sliced = f"{dst}-slices"
    tasks = max(1, math.ceil(sum(total_bytes(spark, path) for path in _folders(df)) / target_bytes / slices))
    order = [F.col(first).asc_nulls_first(), F.col(second).asc_nulls_first(), row_hash(df)]
    (df.repartitionByRange(slices * tasks, *order)
     .withColumn("_slice", F.floor(F.spark_partition_id() / tasks).cast("int"))
     .write.partitionBy("_slice").parquet(sliced))
    rows = spark.read.schema(T.StructType([*df.schema, T.StructField("_slice", T.IntegerType())])).parquet(sliced)
    for number in range(slices):
        part = rows.where(F.col("_slice") == number).drop("_slice")
        order = [F.col(second).asc_nulls_first(), F.col(first).asc_nulls_first(), row_hash(part)]
        part.repartitionByRange(files // slices, *order).write.mode("append").parquet(dst)
    return spark.read.schema(df.schema).parquet(dst)


def _folders(df: DataFrame) -> set[str]:
    return {path.rsplit("/", 1)[0] for path in df.inputFiles()}


def files_by_value(stored: DataFrame, columns: list[str]) -> DataFrame:
    """For each value of the columns, its rows and the files that a lookup has to open.

    A reader skips a file if the value lies outside the file's range, from its least to its
    greatest value; for null, if the file has no null.  Values are compared as text.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns)))
    counts = (stored.select(F.col("_metadata.file_path").alias("file"), pairs.alias("pair"))
              .groupBy("file", "pair.column_name", "pair.value").agg(F.count("*").alias("n")))
    ranges = counts.groupBy("file", "column_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.max(F.col("value").isNull()).alias("has_null"))
    # One row for each column, with as many ranges as there are files.
    by_column = ranges.groupBy("column_name").agg(F.collect_list(F.struct("low", "high", "has_null")).alias("ranges"))
    values = counts.groupBy("column_name", "value").agg(F.sum("n").alias("row_count"))
    needed = F.filter("ranges", lambda r: F.when(F.col("value").isNull(), r["has_null"])
                      .otherwise(F.col("value").between(r["low"], r["high"])))
    return values.join(F.broadcast(by_column), "column_name").select(
        "column_name", "value", "row_count", F.size(needed).cast("long").alias("files_needed"),
        F.size("ranges").cast("long").alias("files_total"))


def files_in_use(history: DataFrame, keys: list[str]) -> DataFrame:
    """Which stored files of an append-only history still hold a current row.

    ``history`` is read from its files and has ``version`` and ``change``.  A row is current
    until a later version has one for the same key; a 'delete' never is.  For each file:
    ``path``, ``added_version``, its ``row_count`` and ``current_rows``, whether it is
    ``live``, and if not, the ``removed_version`` that replaced its last current row.
    """
    rows = history.select(*keys, F.col("version").cast("long"), "change", F.col("_metadata.file_path").alias("path"))
    following = F.lead("version").over(Window.partitionBy(*keys).orderBy("version"))
    replaced = F.when(F.col("change") == "delete", F.col("version")).otherwise(following)
    return (rows.withColumn("replaced", replaced).groupBy("path")
            .agg(F.min("version").alias("added_version"), F.count("*").alias("row_count"),
                 F.count_if(F.col("replaced").isNull()).alias("current_rows"), F.max("replaced").alias("last"))
            .select("path", "added_version",
                    F.when(F.col("current_rows") == 0, F.col("last")).alias("removed_version"),
                    (F.col("current_rows") > 0).alias("live"), "row_count", "current_rows"))
