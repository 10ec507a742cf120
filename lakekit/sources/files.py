"""File and table sources and sinks: delimited text, JSON lines, Parquet, text,
binary listings, external and partitioned tables, JDBC, and cache warming."""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.scalar import json_field, json_parsed, parse_json, row_hash


# --------------------------------------------------------------------- readers

def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|",
                   trailing_separator: bool = True, header: bool = False) -> DataFrame:
    """Headerless delimited text bound to ``schema`` by position.

    Each line ending in a trailing separator yields one extra, empty field; it is
    declared as a throw-away column and dropped.  Declaring the schema avoids the
    extra pass that type inference costs.
    """
    fields = list(schema.fields)
    if trailing_separator:
        fields.append(T.StructField("_trailing_empty", T.StringType()))
    df = (spark.read.schema(T.StructType(fields))
          .option("sep", sep).option("header", str(header).lower())
          .option("mode", "PERMISSIVE").option("nullValue", "")
          .option("emptyValue", "").option("quote", "")
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
          .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]")
          .csv(path))
    return df.drop("_trailing_empty") if trailing_separator else df


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   sep: str = ",", **options) -> DataFrame:
    """CSV with a declared schema (no inference pass)."""
    reader = spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
              corrupt_column: str = "corrupt_record") -> DataFrame:
    """One row for each line of JSON-lines files, from a file, folder or glob.

    A line that is not one complete JSON object, an empty one included, keeps its raw text in
    ``corrupt_column`` and has nulls everywhere else."""
    lines = spark.read.text(path).select("value", parse_json("value", schema).alias("parsed"))
    return lines.select(*[json_field("parsed", name).alias(name) for name in schema.names],
                        F.when(~json_parsed("parsed"), F.col("value")).alias(corrupt_column))


def scan_binary(spark: SparkSession, path: str, glob: str | None = None,
                recursive: bool = False, with_content: bool = True) -> DataFrame:
    """One row per file: path, modificationTime, length and (optionally) content.

    Without ``content`` only the listing is materialised, which makes this the
    distributed file lister.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(path)
    return df if with_content else df.drop("content")


# --------------------------------------------------------------------- writers

def write_parquet(df: DataFrame, path: str, codec: str = "snappy", files: int | None = None,
                  mode: str = "errorifexists") -> str:
    """Parquet export with a codec (none, gzip, snappy, zstd...).

    ``files`` caps the file count by coalescing; it is never forced to one by default.
    """
    out = df.coalesce(files) if files else df
    out.write.mode(mode).option("compression", codec).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True,
              sep: str = ",", file_rows: int = 1_000_000) -> str:
    """Delimited export, at most ``file_rows`` rows to a file: a reader takes each file as one task.  Quotes and escapes are RFC-4180 style so text with commas,
    quotes and newlines survives; null is written unquoted-empty and empty text
    as a quoted empty string, so the two stay distinct."""
    (df.write.mode(mode).option("maxRecordsPerFile", file_rows)
     .option("header", str(header).lower()).option("sep", sep)
     .option("quote", '"').option("escape", '"').option("nullValue", "")
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


EMPTY_MARK = "\u0000"


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   sep: str = ",") -> DataFrame:
    """Reads what :func:`write_csv` wrote, with a declared schema.

    An unquoted empty field is null and a quoted empty field is empty text: the
    reader marks quoted-empty values and the marks are turned back into ''."""
    df = (spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep)
          .option("quote", '"').option("escape", '"').option("multiLine", "true")
          .option("nullValue", "").option("emptyValue", EMPTY_MARK)
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("mode", "FAILFAST").csv(path))
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def tag_table(spark: SparkSession, name: str, **properties: str) -> None:
    """Attach table properties, e.g. ``quality='silver'``."""
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Expose files at ``path`` as a table without moving them."""
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
    return spark.table(name)


def partitioned_table(spark: SparkSession, df: DataFrame, path: str, by: Sequence[str],
                      name: str | None = None, mode: str = "errorifexists",
                      target_bytes: int = 16 * 1024 * 1024) -> str:
    """One folder per partition value, readable back as a table.

    A task sorts its rows before it writes them, and in memory they take many times their
    stored size, so ``target_bytes`` of stored rows to a task are few.

    Rows are range-partitioned on the partition columns plus a row hash, so each
    writing task covers few folders (few files) while a large partition value is
    still split across several tasks instead of landing in one.
    """
    n = _tasks_for(df, target_bytes)
    tie = row_hash(df)
    df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in by], tie) \
        .write.mode(mode).partitionBy(*by).parquet(path)
    if name:
        spark.catalog.createTable(name, path=path, source="parquet")
        spark.catalog.recoverPartitions(name)
    return path


def _tasks_for(df: DataFrame, target_bytes: int) -> int:
    """Writing tasks so each handles about ``target_bytes``, from the optimizer's
    size estimate (no extra job)."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(df.sparkSession.sparkContext.defaultParallelism, min(100_000, size // target_bytes + 1))


def append_and_refresh(spark: SparkSession, df: DataFrame, table: str, path: str,
                       fmt: str = "parquet") -> None:
    """Append files behind an external table, then refresh so readers see them."""
    df.write.mode("append").format(fmt).save(path)
    spark.catalog.refreshTable(table)


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "errorifexists",
               batchsize: int = 10_000, num_partitions: int | None = None, **props) -> None:
    """Bulk insert into a SQL database table in batches from every task."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batchsize).mode(mode)
    if num_partitions:
        w = w.option("numPartitions", num_partitions)
    for k, v in props.items():
        w = w.option(k, v)
    w.save()


def jdbc_read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int,
                     upper: int, num_partitions: int, **props) -> DataFrame:
    """Parallel read of a SQL table split into ``num_partitions`` ranges of ``column``."""
    r = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
         .option("partitionColumn", column).option("lowerBound", lower)
         .option("upperBound", upper).option("numPartitions", num_partitions))
    for k, v in props.items():
        r = r.option(k, v)
    return r.load()


def warm_tables(spark: SparkSession, tables: dict[str, DataFrame],
                level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Cache each table (memory, spilling to disk) and count it once to fill the cache.

    Returns (table_name, row_count).  Only one number per table reaches the driver.
    """
    rows = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        spark.catalog.cacheTable(name, level)
        rows.append((name, spark.table(name).count()))
    return spark.createDataFrame(rows, "table_name string, row_count long")


def timed(fn, *args, **kwargs):
    """(result, seconds) of one call."""
    t0 = time.perf_counter()
    out = fn(*args, **kwargs)
    return out, time.perf_counter() - t0


def listing_bytes(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """File count and total bytes under a folder (recursively), listing only."""
    return scan_binary(spark, path, glob=glob, recursive=True, with_content=False) \
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
