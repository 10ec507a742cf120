"""Documents whose text statistics are far from what is usual for their language and source.

Each text gives a vector of shares between 0 and 1.  For each group of documents, the minimum
covariance determinant gives a centre and a covariance that bad texts cannot move: those of the
three quarters of the documents that lie closest together.  A document is an outlier when its
Mahalanobis distance from the centre is beyond what nearly all usual texts keep.

The estimate starts from the medians and from the most frequent values, and each step takes the
closest three quarters anew until the determinant no longer falls; the smaller one wins.  A step
is one grouped sum over the documents of the groups whose determinant still falls: they are summed by
distance, so a group sends a few hundred rows however large it is, and all sums are of whole numbers,
so their order does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.session import work_dir

LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Documents that a group needs for an estimate of its own; smaller groups share one.
LEAST_GROUP = 100
CLOSEST = 0.75
#: The share of usual texts that would be rejected if the vectors were normally distributed.
REJECTED = 1e-6
MOST_STEPS = 20
#: A determinant whose logarithm sinks by less than this no longer falls.
LEAST_FALL = 0.001
#: The vectors are whole numbers from 0 to this.
LEVELS = 1000
#: Differences of this size do not matter, even where all usual texts are equal.
TOLERANCE = 40.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["word_length", "symbols", "marks", "digits", "capitals", "repeated_words"]
_SIZE = len(SHARES)
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]

_SPACES = b" \t\n\x0b\x0c\r"
_CONTINUED = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_DIGITS = b"0123456789"
_CAPITALS = bytes(range(0x41, 0x5B))
_LETTERS = _CAPITALS + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))


def repeated_words(found: list[bytes]) -> int:
    """How many words lie in a window of three words that the text holds at least twice."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(found))}
    ids = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
    if len(ids) < 4:
        return 0
    pairs = ids[:-2] * len(numbers) + ids[1:-1]
    if len(numbers) >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, places, counts = np.unique(pairs * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[places] > 1)
    marked = np.zeros(len(ids), bool)
    for offset in range(3):
        marked[at + offset] = True
    return int(np.count_nonzero(marked))


def statistics(text: bytes | None) -> tuple[list[int], list[int]]:
    """The values of ``COUNTS`` and ``SHARES`` of a whole text."""
    text = text or b""
    found = text.split()
    kept = lambda dropped: len(text.translate(None, dropped))
    word_chars = kept(_SPACES + _CONTINUED)
    symbols, capitals = len(text) - kept(_SYMBOLS), len(text) - kept(_CAPITALS)
    digits, marks = len(text) - kept(_DIGITS), kept(_SPACES + _DIGITS + _LETTERS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = [len(found), word_chars, symbols, len(lines) - len(set(lines)), repeated_words(found)]
    parts = [(word_chars, word_chars + 5 * len(found)), (symbols, symbols + len(found)), (marks, word_chars),
             (digits, word_chars), (capitals, word_chars), (counts[4], len(found))]
    return counts, [LEVELS * part // max(1, whole) for part, whole in parts]


def text_statistics(text: Column) -> Column:
    """The counts of a text, and its ``shares``; all zero for a null or blank one."""
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [statistics(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays(
                [*(pa.array([counts[i] for counts, _ in found], pa.int64()) for i in range(len(COUNTS))),
                 pa.array([shares for _, shares in found], pa.list_(pa.int64()))], [*COUNTS, "shares"])

    return F.arrow_udf(measure, f"{', '.join(f'{name} long' for name in COUNTS)}, shares array<long>")(
        text.cast("binary"))


def chi_square_share(x: float, degrees: int) -> float:
    """The share of a chi-square distribution below ``x``, for an even number of degrees."""
    return 1 - exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(degrees // 2))


def chi_square_bound(share: float, degrees: int) -> float:
    """The value below which that share of a chi-square distribution lies."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return low


#: The covariance of the closest part of a normal distribution is smaller than that of all.
_WIDEN = CLOSEST / chi_square_share(chi_square_bound(CLOSEST, _SIZE), _SIZE + 2)
ESTIMATE = "group string, start int, centre array<double>, inverse array<double>, determinant double, falls boolean"


def _estimate(group: str, start: int, centre: np.ndarray, covariance: np.ndarray, before: float | None) -> pa.Table:
    """``before`` is the determinant of the step before, if there was one."""
    covariance = covariance + np.eye(_SIZE) * TOLERANCE ** 2
    determinant = float(np.linalg.slogdet(covariance)[1])
    return pa.table({"group": [group], "start": pa.array([start], pa.int32()), "centre": [centre.tolist()],
                     "inverse": [np.linalg.inv(covariance).ravel().tolist()],
                     "determinant": [determinant if before is not None else np.inf],
                     "falls": [before is None or determinant <= before - LEAST_FALL]})


def first_estimates(rows: pa.Table) -> pa.Table:
    """From how often each share has each value: centres at the medians and at the most frequent values."""
    held = np.zeros((_SIZE, LEVELS + 1))
    held[rows["share"].to_numpy(), rows["value"].to_numpy()] = rows["n"].to_numpy()
    below = np.cumsum(held, axis=1) / held.sum(axis=1, keepdims=True)
    low, middle, high = (np.argmax(below >= part, axis=1).astype(float) for part in (0.25, 0.5, 0.75))
    spread = np.diag(((high - low) / 1.349) ** 2)
    group = rows["group"][0].as_py()
    return pa.concat_tables([_estimate(group, 0, middle, spread, None),
                             _estimate(group, 1, np.argmax(held, axis=1).astype(float), spread, None)])


def next_estimate(rows: pa.Table) -> pa.Table:
    """From sums by distance: the centre and covariance of the closest part of the documents."""
    rows = rows.sort_by("distance")
    counts = np.cumsum(rows["n"].to_numpy())
    last = int(np.searchsorted(counts, CLOSEST * counts[-1])) + 1
    sums = np.array([rows[f"s{i}"][:last].to_numpy().sum() for i in range(_SIZE)]) / counts[last - 1]
    squares = np.zeros((_SIZE, _SIZE))
    for i, j in _PAIRS:
        squares[i, j] = squares[j, i] = rows[f"q{i}_{j}"][:last].to_numpy().sum() / counts[last - 1]
    return _estimate(rows["group"][0].as_py(), rows["start"][0].as_py(), sums,
                     (squares - np.outer(sums, sums)) * _WIDEN, rows["determinant"][0].as_py())


def squared_distance(shares: Column, centre: Column, inverse: Column) -> Column:
    apart = [shares[i] - centre[i] for i in range(_SIZE)]
    return sum(apart[i] * apart[j] * inverse[i * _SIZE + j] * (1 if i == j else 2) for i, j in _PAIRS)


def group_names(spark: SparkSession, rows: DataFrame, depth: int) -> DataFrame:
    """The ``group`` of each ``names``: these names themselves if enough rows have them.

    Rows of rarer names share a group with others that agree in all but the last name and are too
    rare as well, and so on up to one group of all the rest.  If even that is too small, it has none.
    """
    found = rows.groupBy("names").agg(F.count("*").alias("n")).withColumn("group", F.lit(None).cast("string"))
    for length in range(depth, 0, -1):
        shared = F.slice("names", 1, length)
        rest = F.sum(F.when(F.col("group").isNull(), F.col("n"))).over(Window.partitionBy(shared))
        found = found.withColumn("rest", rest).withColumn("group", F.coalesce("group", F.when(
            F.col("rest") >= LEAST_GROUP, F.to_json(F.struct(F.lit(length).alias("length"), shared.alias("names"))))))
    path = work_dir(spark, "quality-groups")
    found.select("names", "n", "group").write.parquet(path)
    found = spark.read.schema("names array<string>, n long, group string").parquet(path)
    left = found.where("group is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return found.select("names", F.coalesce("group", F.lit("rest")).alias("group")).where(
        F.lit(left >= LEAST_GROUP) | (F.col("group") != "rest"))


def robust_estimates(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each ``group`` from the ``shares`` of all its rows."""
    def stored(found: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        found.write.parquet(path)
        return spark.read.schema(found.schema).parquet(path)

    rows = stored(rows.select("group", "shares"), "quality-shares")
    values = rows.select("group", F.posexplode("shares").alias("share", "value")).groupBy("group", "share", "value")
    found = stored(values.agg(F.count("*").alias("n")).groupBy("group").applyInArrow(first_estimates, ESTIMATE),
                   "estimates")
    sums = [F.sum(F.col("shares")[i]).alias(f"s{i}") for i in range(_SIZE)]
    squares = [F.sum(F.col("shares")[i] * F.col("shares")[j]).alias(f"q{i}_{j}") for i, j in _PAIRS]
    distance = F.round(16 * F.log2(1 + squared_distance(F.col("shares"), F.col("centre"), F.col("inverse"))))
    settled = found.where("not falls")
    for _ in range(MOST_STEPS):
        found = stored(rows.join(found.where("falls"), "group")
                       .groupBy("group", "start", "determinant", distance.cast("int").alias("distance"))
                       .agg(F.count("*").alias("n"), *sums, *squares)
                       .groupBy("group", "start").applyInArrow(next_estimate, ESTIMATE), "estimates")
        settled = settled.union(found.where("not falls"))
        if found.where("falls").isEmpty():
            break
    return settled.union(found.where("falls")).groupBy("group").agg(
        F.min_by(F.struct("centre", "inverse"), F.struct("determinant", "start")).alias("usual"))


def judge_quality(spark: SparkSession, docs: DataFrame, text: str = "text",
                  keys: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """All rows without their text, with ``COUNTS``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``LEAST_WORDS`` words and texts of which more than
    half is repeated.  ``kept`` is false for them and for outliers among the others of the same
    ``keys``.  Null keys count as empty text; a null text fails as an empty one does.  Groups too
    small for an estimate are judged together; if even all of these have fewer than ``LEAST_GROUP``
    texts, only the base rules apply to them.  Repeated rows stay, and equal texts of a group are
    judged alike.  A column that has the name of a new one gives way to it.
    """
    new = [*COUNTS, "base_failed", "kept"]
    carried = [name for name in docs.columns if name.lower() not in (text.lower(), *new)]
    names = F.array(*[F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys])
    measured = docs.select(F.struct(*carried).alias("row"), names.alias("names"),
                           text_statistics(F.col(text)).alias("found"))
    path = work_dir(spark, "text-statistics")
    measured.write.parquet(path)
    measured = spark.read.schema(measured.schema).parquet(path).select("row", "names", "found.*").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    passed = measured.where("not base_failed")
    groups = group_names(spark, passed, len(keys))
    usual = robust_estimates(spark, passed.select("names", "shares").join(groups, "names"))
    far = squared_distance(F.col("shares"), F.col("usual.centre"), F.col("usual.inverse")) > chi_square_bound(
        1 - REJECTED, _SIZE)
    judged = (measured.join(groups.join(usual, "group").select("names", "usual"), "names", "left")
              .withColumn("kept", ~(F.col("base_failed") | F.coalesce(far, F.lit(False)))))
    return judged.select("row.*", *new)
