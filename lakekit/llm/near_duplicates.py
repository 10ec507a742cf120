"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

1.  Each text becomes the set of its distinct five-word shingles.  Texts with equal
    sets form one class, and only one document of each class goes on.
2.  A class gets 240 MinHash values.  Bands of five of them are bucket keys: two sets
    of similarity 0.75 share at least one of the 48 buckets but for about two pairs
    in a million.
3.  All MinHash values are also folded into an odd sketch, a bitmap in which each
    value flips one bit.  The number of bits that differ between two sketches gives
    their similarity, most precisely when it is high, so that clearly different pairs
    from a bucket are discarded without their texts.  A second odd sketch, of the whole
    shingle set, never differs in more bits than the sets have shingles not in common.
    It proves of most other pairs of short texts that they are too different.
4.  What is left is confirmed on the full sets, and the links are joined into
    components.

The least member of a bucket leads it.  Every class is first compared with one leader
only, the one it shares most buckets with, which links almost all of a large group of
copies by one pair each.  Then it is compared with those of its leaders, and at last with
those members of its buckets, that did not end up in its component.  So no link is lost,
and large groups never make all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lakekit.llm.batches import small_batches
from lakekit.llm.components import connected_components
from lakekit.llm.text import mix, odd_multipliers, shingle_set
from lakekit.session import work_dir

BANDS, BAND_ROWS = 48, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
#: Sketches of sets at the least similarity differ in about 96 bits, with a standard
#: deviation of about 10; five deviations more are still compared in full.
MOST_BITS = 150
#: Longs in the sketch of the whole set; it tells texts of up to about 2000 words apart.
SET_WORDS = 16
#: Bits of the filter that tells which texts occur in a pair: 8 MB for any corpus.
FILTER_BITS = 1 << 26

#: A set that more than one in so many documents share is joined without a shuffle; there are fewer such sets than this.
HOT_SHARE = 1 << 10

_MULTIPLIERS = odd_multipliers(SAMPLES, seed=7)
_SALTS = odd_multipliers(SAMPLES, seed=11)
_BAND_PLACES = odd_multipliers(SAMPLES, seed=13).reshape(BANDS, BAND_ROWS)
_BLOCK = 2048

FEATURES = ("doc_id long, n_shingles long, set_id binary, bands array<long>, "
            + ", ".join(f"s{i} long" for i in range(SKETCH_WORDS + SET_WORDS)))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of a non-empty shingle set under each of the hash functions."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        values = shingles[None, start:start + _BLOCK] * _MULTIPLIERS[:, None]
        np.minimum(least, (values ^ _SALTS[:, None]).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    return mix((least.reshape(BANDS, BAND_ROWS) * _BAND_PLACES).sum(axis=1, dtype=np.uint64))


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """Flips one bit for each MinHash value: equal values cancel out between two sketches."""
    return parities(mix(least * _SALTS + np.arange(SAMPLES, dtype=np.uint64)), SKETCH_WORDS)


def parities(hashes: np.ndarray, words: int) -> np.ndarray:
    """A bitmap of so many longs, in which each hash flips one bit."""
    places = (hashes % np.uint64(64 * words)).astype(np.int64)
    bits = (np.bincount(places, minlength=64 * words) & 1).astype(np.uint8)
    return np.packbits(bits, bitorder="little").view("<i8")


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    longs = SKETCH_WORDS + SET_WORDS
    names = ["doc_id", "n_shingles", "set_id", "bands", *(f"s{i}" for i in range(longs))]
    for batch in batches:
        counts, set_ids, bands, sketches = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            counts.append(len(shingles))
            if len(shingles):
                least = minhashes(shingles)
                set_ids.append(xxh3_128_digest(shingles.tobytes()))
                bands.append(band_keys(least).view(np.int64))
                sketches.append(np.concatenate([odd_sketch(least), parities(mix(shingles), SET_WORDS)]))
            else:
                set_ids.append(None)
                bands.append(None)
                sketches.append(np.zeros(longs, np.int64))
        grid = np.array(sketches, np.int64).reshape(-1, longs)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(set_ids, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())),
             *(pa.array(grid[:, i]) for i in range(longs))], names)


def differing_bits(a: str, b: str, words: range) -> Column:
    """Population count of the exclusive or of some longs of two sketch structs."""
    return reduce(Column.__add__, (F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in words))


def maybe_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sketch structs leave it open that their sets reach the similarity.

    Two sets reach it if at most ``(100 - percent) / (100 + percent)`` of the sum of
    their sizes are shingles not in common.
    """
    apart = differing_bits(a, b, range(SKETCH_WORDS, SKETCH_WORDS + SET_WORDS))
    return ((apart * (100 + percent) <= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * (100 - percent))
            & (differing_bits(a, b, range(SKETCH_WORDS)) <= MOST_BITS))


def probably_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``wanted``, and perhaps a few more.

    The ids are hashed into a bitmap of fixed size that is sent to all workers, so that
    texts outside any pair are not shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmaps), "_bucket")
            .where(F.get(F.array(*(F.lit(1 << i) for i in range(8))), (place % 8).cast("int"))
                   .bitwiseAND(byte) != 0).select(*docs.columns))


def confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = probably_in(docs, wanted)
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, left = None, None
        for batch in batches:
            found = []
            for a, b, text_a, text_b in zip(*batch.columns):
                if known != a.as_py():
                    known, left = a.as_py(), shingle_set(text_a.as_py())
                right = shingle_set(text_b.as_py())
                both = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * both >= percent * (len(left) + len(right) - both):
                    found.append((known, b.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in range(2)], ["a", "b"])

    return (pairs.join(second, "b").join(first, "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text",
                    percent: int = 75) -> DataFrame:
    """Groups documents whose shingle sets have at least ``percent`` % in common.

    Returns for each row ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id
    reachable over links, its own included) and ``kept`` (whether that is its own).
    A text without words, empty or null, has no shingles and is linked with nothing.
    A text of fewer than five words is one shingle.  Rows that share a doc_id count as
    one document.  A row without a doc_id is linked with nothing: it is kept and its
    component is null.  An empty table gives an empty result.

    ``percent`` can be raised; below 75 the bands would miss pairs.
    """
    if percent < 75:
        raise ValueError("the bands are laid out for similarities of 75 % and more")
    def save(rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        with small_batches(spark):
            rows.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    features = save(docs.select("doc_id", F.col("text").cast("binary"))
                    .mapInArrow(_features, FEATURES), "shingle-features")
    usable = features.where("doc_id is not null and n_shingles > 0")
    classes = save(usable.groupBy("set_id").agg(F.min("doc_id").alias("head"), F.count("*").alias("copies")),
                   "shingle-sets")
    heads = save(usable.join(classes.select("set_id", F.col("head").alias("doc_id")), ["set_id", "doc_id"])
                 .dropDuplicates(["set_id", "doc_id"]), "shingle-classes")

    buckets = _shared_buckets(heads)
    members = save(buckets, "bucket-members")
    sketches = heads.select(F.col("doc_id").alias("id"), F.struct(
        "n_shingles", *(f"s{i}" for i in range(SKETCH_WORDS + SET_WORDS))).alias("sketch"))
    tried = save(_close(_closest_leaders(members), sketches, percent), "likely-pairs")
    links = save(confirm(tried, docs, percent).union(_repeated_ids(usable, classes)), "near-links")
    components = connected_components(spark, links)
    for pairs_apart in (_leaders_apart, _members_apart):
        pairs = save(pairs_apart(members, sketches, components, percent).join(tried, ["a", "b"], "left_anti"),
                     "pairs-apart")
        if not pairs.isEmpty():
            tried = tried.union(pairs)
            found = save(confirm(pairs, docs, percent), "near-links")
            if not found.isEmpty():
                links = links.union(found)
                components = connected_components(spark, links)

    labels = classes.join(components.toDF("head", "component"), "head", "left").select(
        "set_id", "copies", F.coalesce("component", "head").alias("component"))
    return (_labelled(features.select("doc_id", "n_shingles", "set_id"), labels)
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text",
                            percent: int = 75) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    The least doc_id of a group stays.  Of rows that share a doc_id one stays; rows
    without a doc_id all do.
    """
    groups = near_duplicates(spark, docs, text, percent)
    kept = groups.where("kept and doc_id is not null").select(F.col("doc_id").alias("_kept"))
    single = (docs.join(kept.distinct(), F.col("doc_id") == F.col("_kept")).drop("_kept")
              .dropDuplicates(["doc_id"]))
    return single.unionByName(docs.where("doc_id is null"))


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row with the ``component`` of its set, null if it has none.

    A shuffle would send all rows of a very common set to one task, so the few labels of
    such sets are sent to the rows instead.
    """
    least = -(-rows.count() // HOT_SHARE)
    hot = F.broadcast(labels.where(F.col("copies") > least).drop("copies"))
    others = rows.where("set_id is not null").join(hot, "set_id", "left_anti")
    return rows.join(hot, "set_id").unionByName(
        others.join(labels.where(F.col("copies") <= least).drop("copies"), "set_id", "left")).unionByName(
        rows.where("set_id is null").withColumn("component", F.lit(None).cast("long")))


def _shared_buckets(heads: DataFrame) -> DataFrame:
    """``band, key, id`` of every bucket with several members, its size and least member."""
    rows = heads.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "key"))
    buckets = rows.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    return rows.join(buckets.where("n > 1"), ["band", "key"])


def _closest_leaders(members: DataFrame) -> DataFrame:
    """For each class the bucket leader that it shares most buckets with, the least of several."""
    shared = members.where("id != least").groupBy("id", "least").agg(F.count("*").alias("shared"))
    return shared.groupBy("id").agg(F.max_by("least", F.struct("shared", -F.col("least"))).alias("a")).select(
        "a", F.col("id").alias("b"))


def _close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that may be similar by their sketches."""
    return (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
            .where(maybe_similar("sketch_a", "sketch_b", percent)).select("a", "b"))


def _grouped(members: DataFrame, components: DataFrame) -> DataFrame:
    """Bucket members with the components that they and their leader are in by now."""
    return (members.join(components.toDF("id", "group"), "id", "left")
            .join(components.toDF("least", "least_group"), "least", "left")
            .withColumn("group", F.coalesce("group", "id"))
            .withColumn("least_group", F.coalesce("least_group", "least")))


def _leaders_apart(members: DataFrame, sketches: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Close pairs of a bucket's leader and a member that are not in one component yet."""
    apart = _grouped(members, components).where("group != least_group")
    return _close(apart.select(F.col("least").alias("a"), F.col("id").alias("b")).distinct(), sketches, percent)


def _members_apart(members: DataFrame, sketches: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Close pairs of any two members of a bucket that are not in one component yet."""
    labelled = (_grouped(members.where("n > 2"), components)
                .join(sketches, "id").select("band", "key", "id", "group", "least_group", "sketch"))
    apart = labelled.where("group != least_group").alias("x")
    close = ((F.col("x.band") == F.col("y.band")) & (F.col("x.key") == F.col("y.key"))
             & (F.col("x.group") != F.col("y.group"))
             & maybe_similar("x.sketch", "y.sketch", percent))
    return (apart.join(labelled.alias("y"), close)
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def _repeated_ids(usable: DataFrame, classes: DataFrame) -> DataFrame:
    """Links the classes of a doc_id that occurs with several texts."""
    several = (usable.groupBy("doc_id").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
               .where("low != high").select("doc_id"))
    return usable.join(several, "doc_id").join(classes, "set_id").select(
        F.col("head").alias("a"), F.col("doc_id").alias("b"))
