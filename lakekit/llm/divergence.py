"""How the word use of each source differs from that of others in its language.

1. The first pass over the texts counts in how many documents of a language each term occurs,
   exactly; terms of fewer documents than asked are dropped.
2. The terms that are left go into minimal perfect hashes, one for each shard of a language.
3. The second pass counts how often each group, a source of a language, uses each term.  Its tasks
   hold the hashes and a dense row of counters for each group, one slot a term.  If all hashes take
   more than ``PASS_BYTES``, they are sent in parts, with a pass for each.
4. Smoothed shares of the counts, in whole billionths, are compared between groups shard by shard.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.perfect_hash import PerfectHash
from lakekit.session import work_dir

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
PASS_BYTES = 128 << 20
#: Counters that a task holds, and entries that it gathers, before it passes them on.
TASK_COUNTERS = 1 << 23
TASK_ENTRIES = 1 << 19
#: Shares of terms and groups that are compared at once.
SHARD_CELLS = 1 << 20

#: Only ASCII letters and characters beyond ASCII are part of a term; A-Z are lowered.
_TERM_BYTES = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
SHARE = "1 + (1000000000 * (cast(n as decimal(20, 0)) + 5)) div greatest(1, cast(total as decimal(20, 0)) + 5 * terms)"


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each language a term occurs; a term may come in several rows."""
    found: dict[bytes, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, own in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(own), pa.binary()).cast(pa.string()),
                 pa.array(list(own), pa.binary()).cast(pa.string()), pa.array(list(own.values()), pa.int64())],
                ["lang", "term", "n"])
        found.clear()

    for batch in batches:
        for lang, text in zip(*(batch[name] for name in ("lang", "text"))):
            found[lang.as_py()].update(set(terms(text.as_py())))
            if sum(map(len, found.values())) > TASK_ENTRIES:
                yield from counted()
    yield from counted()


def hash_shard(rows: pa.Table) -> pa.Table:
    """The perfect hash of the terms of one shard."""
    table = PerfectHash.of(rows["term"].cast(pa.binary()).to_pylist())
    encoded = pickle.dumps((table.levels, table.words))
    return pa.table({"lang": rows["lang"][:1], "shard": rows["shard"][:1], "size": pa.array([len(encoded)], pa.int64()),
                     "hash": pa.array([encoded], pa.binary())})


def count_terms(shards: dict[bytes, int], hashes: dict[tuple[bytes, int], bytes]):
    """How often each source of a language uses the terms of the hashes; a term may come in several rows.

    ``shards`` is the number of shards of each language, ``hashes`` those of some of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {key: PerfectHash(*pickle.loads(encoded)) for key, encoded in hashes.value.items()}
        waiting: dict[tuple[bytes, bytes], Counter] = defaultdict(Counter)
        counters: dict[tuple[bytes, bytes, int], np.ndarray] = {}

        def increment() -> None:
            for (lang, source), own in waiting.items():
                words, n = np.array(list(own), object), np.fromiter(own.values(), np.int64, len(own))
                dealt = np.fromiter(map(crc32, own), np.int64, len(own)) % shards[lang]
                for shard in np.unique(dealt).tolist():
                    if (table := held.get((lang, shard))) is None:
                        continue
                    at = np.flatnonzero(dealt == shard)
                    slots = table.find(words[at].tolist())
                    if (lang, source, shard) not in counters:
                        counters[lang, source, shard] = np.zeros(len(table.words), np.int64)
                    counters[lang, source, shard][slots[slots >= 0]] += n[at[slots >= 0]]
            waiting.clear()

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), row in counters.items():
                used = np.flatnonzero(row)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([value] * len(used), pa.binary()).cast(pa.string()) for value in (lang, source)),
                     pa.array([shard] * len(used), pa.int32()),
                     held[lang, shard].words.take(pa.array(used)).cast(pa.string()), pa.array(row[used])],
                    ["lang", "source", "shard", "term", "n"])
            counters.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch[name] for name in ("lang", "source", "text"))):
                if lang.as_py() in shards:
                    waiting[lang.as_py(), source.as_py()].update(terms(text.as_py()))
                    if sum(map(len, waiting.values())) > TASK_ENTRIES:
                        increment()
                        if sum(map(len, counters.values())) > TASK_COUNTERS:
                            yield from counted()
        increment()
        yield from counted()
    return count


def compare_sources(rows: pa.Table) -> pa.Table:
    """The summed differences of the shares of all pairs of sources over the terms of one shard.

    A row without a term tells the share of the terms that its source does not use.
    """
    known, own = np.unique(rows["term"].to_numpy(zero_copy_only=False)[rows["term"].is_valid().to_numpy()], return_inverse=True)
    names = rows["source"].combine_chunks().dictionary_encode()
    sources, p = names.indices.to_numpy(), rows["p"].to_numpy()
    used = rows["term"].is_valid().to_numpy()
    unused = np.zeros(len(names.dictionary), np.int64)
    unused[sources[~used]] = p[~used]
    shares = np.repeat(unused[:, None], len(known), axis=1)
    shares[sources[used], own] = p[used]
    sums = np.stack([np.abs(shares - row).sum(axis=1) for row in shares])
    left, right = np.nonzero(~np.eye(len(unused), dtype=bool))
    lang = rows["lang"][0].as_py()
    return pa.table({"lang": pa.array([lang] * len(left), pa.string()), "source": names.dictionary.take(pa.array(left)),
                     "item": names.dictionary.take(pa.array(right)), "value": pa.array(sums[left, right])})


def term_counts(spark: SparkSession, docs: DataFrame, least: int = LEAST_DOCUMENTS,
                pass_bytes: int = PASS_BYTES) -> tuple[DataFrame, DataFrame]:
    """The size of each language, and how often each of its sources uses each frequent term.

    The first has ``lang``, ``sources``, ``terms`` and ``shards``; the second ``lang``, ``source``,
    ``shard``, ``term`` and ``n`` (1 or more).  ``docs`` has ``lang``, ``source`` and ``text``.
    """
    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    raw = docs.select(*(F.col(name).cast("binary").alias(name) for name in ("lang", "source", "text")))
    frequent = stored(raw.select("lang", "text").mapInArrow(count_documents, "lang string, term string, n long")
                      .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("n"), "terms")
    languages = stored(docs.groupBy("lang").agg(F.count_distinct("source").alias("sources")).join(
        frequent.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").select(
        "lang", "sources", F.coalesce("terms", F.lit(0)).alias("terms"),
        F.expr(f"cast(1 + coalesce(terms, 0) * sources div {SHARD_CELLS} as int)").alias("shards")), "languages")
    dealt = frequent.join(languages.select("lang", "shards"), "lang").select(
        "lang", (F.crc32(F.col("term").cast("binary")) % F.col("shards")).cast("int").alias("shard"), "term")
    hashes = stored(dealt.groupBy("lang", "shard").applyInArrow(
        hash_shard, "lang string, shard int, size long, hash binary"), "perfect-hashes")
    shards = {r.lang.encode(): r.shards for r in languages.where("terms > 0").select("lang", "shards").toLocalIterator()}
    parts, held = [[]], 0
    for r in hashes.select("lang", "shard", "size").toLocalIterator():
        if parts[-1] and held + r.size > pass_bytes:
            parts.append([])
            held = 0
        parts[-1].append((r.lang, r.shard))
        held += r.size
    counts = []
    for part in parts:
        wanted = spark.createDataFrame(part, "lang string, shard int")
        sent = spark.sparkContext.broadcast({(r.lang.encode(), r.shard): bytes(r.hash) for r in
                                             hashes.join(wanted, ["lang", "shard"], "left_semi").toLocalIterator()})
        counts.append(stored(raw.mapInArrow(count_terms(shards, sent), "lang string, source string, shard int, term string, n long")
                             .groupBy("lang", "source", "shard", "term").agg(F.sum("n").alias("n")), "term-counts"))
        sent.destroy()
    all_counts = counts[0]
    for more in counts[1:]:
        all_counts = all_counts.unionByName(more)
    return languages, all_counts


def source_divergence(spark: SparkSession, docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
                      pass_bytes: int = PASS_BYTES) -> DataFrame:
    """How much each source of a language differs from each other one, and the terms it uses most above the usual.

    One row for each ``lang``, ``source``, ``part`` and ``item``, with ``value`` and ``rank``, largest
    value first and equal ones by item:

    * ``pair``: ``item`` is another source of the language and ``value`` the summed difference of the
      smoothed shares, in billionths, of all terms of at least ``least`` documents of the language;
    * ``term``: ``item`` is a term that the source uses and ``value`` by how much its share is above
      that of the whole language; the first ``top`` of them.

    Null values of ``lang``, ``source`` and ``text`` count as empty ones.  Sources without terms are
    compared like others; in a language without frequent terms all differences are 0.  Repeated rows
    count each time.  An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    languages, counts = term_counts(spark, docs, least, pass_bytes)
    sources = docs.select("lang", "source").distinct()
    totals = (sources.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(languages, "lang").withColumn("total", F.coalesce("total", F.lit(0))))
    path = work_dir(spark, "source-totals")
    totals.write.parquet(path)
    totals = spark.read.schema(totals.schema).parquet(path)

    share = F.expr(SHARE)
    used = counts.join(totals.select("lang", "source", "total", "terms"), ["lang", "source"])
    unused = totals.select("lang", "source", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                           F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), "total", "terms")
    pairs = (used.unionByName(unused).select("lang", "source", "shard", "term", share.alias("p"))
             .groupBy("lang", "shard").applyInArrow(compare_sources, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    whole = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
             .join(totals.groupBy("lang", "terms").agg(F.sum("total").alias("total")), "lang")
             .select("lang", "term", share.alias("usual")))
    above = (used.select("lang", "source", "term", share.alias("p")).join(whole, ["lang", "term"])
             .where("p > usual").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("usual")).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
              for part, rows in (("pair", pairs), ("term", above))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
