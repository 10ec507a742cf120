"""Machine-learning data preparation, training, scoring and evaluation on MLlib.

Statistics (means, modes, levels, slot means) are computed by distributed
aggregations; only per-column scalars and fitted model parameters reach the
driver.  Randomness is derived from hashes of stable keys and a seed, so results
do not depend on partitioning or on re-running.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_MODULUS = 2 ** 27


# ------------------------------------------------------------------ splitting and sampling

def split_percent(key: Column) -> Column:
    """p = (SHA-1 of the key's decimal text, read as an unsigned big-endian integer,
    modulo 2^27) x 100 / (2^27 - 1).  The modulus keeps the last 27 bits, which
    lie in the last 7 hex digits of the digest."""
    low = F.conv(F.substring(F.sha1(key.cast("string")), -7, 7), 16, 10).cast("long")
    h = F.pmod(low, F.lit(SPLIT_MODULUS))
    return h * F.lit(100.0) / F.lit(SPLIT_MODULUS - 1)


def stable_split(df: DataFrame, key: str, val_pct: float = 10, test_pct: float = 10,
                 name: str = "split") -> DataFrame:
    """'validation', 'test' or 'train' from a hash of the key: adding rows never moves a row."""
    p = split_percent(F.col(key))
    return df.withColumn(name, F.when(p < val_pct, "validation").when(p < val_pct + test_pct, "test")
                         .otherwise("train"))


def unit_hash(*cols: Column) -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of the columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(2 ** 53)).cast("double") / F.lit(float(2 ** 53))


def inject_missing(df: DataFrame, key: str, features: Sequence[str], rate: float = 0.75,
                   seed: int = 0) -> DataFrame:
    """Blanks one feature in about ``rate`` of the rows; the choice depends only on
    (key, seed), so repeated rows and re-runs agree."""
    k = F.col(key)
    chosen = unit_hash(k, F.lit(seed), F.lit("row")) < F.lit(rate)
    which = F.pmod(F.xxhash64(k, F.lit(seed), F.lit("column")), F.lit(len(features)))
    position = {c: i for i, c in enumerate(features)}
    cols = []
    for c in df.columns:
        if c in position:
            blank = chosen & (which == position[c])
            cols.append(F.when(blank, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


#: Rows of a class are numbered in so many hash buckets; fixed, so that neither the
#: size nor the layout of a table changes the sample of a seed.
SAMPLE_BUCKETS = 4096


def balanced_sample(df: DataFrame, label: str, key: str, n: int, seed: int = 0,
                    buckets: int = SAMPLE_BUCKETS) -> DataFrame:
    """``n`` draws with replacement: a class uniformly, then a row of it uniformly.

    Rows are numbered within (class, hash bucket) and offset by bucket, so no class
    is numbered in one task.  Draws are generated by ``range`` and joined to the
    numbered rows on (class, position).  Negative ``n`` returns every row once.
    """
    rows = df.where(F.col(label).isNotNull())
    rowhash = F.xxhash64(*[F.col(c) for c in rows.columns])
    rows = rows.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))).withColumn("_h", rowhash)
    counts = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b")
    offsets = counts.withColumn("_off", F.sum("_n").over(w) - F.col("_n")) \
        .withColumn("_class_size", F.sum("_n").over(Window.partitionBy(label)))
    inner = Window.partitionBy(label, "_b").orderBy(key, "_h")
    numbered = rows.withColumn("_i", F.row_number().over(inner) - 1) \
        .join(F.broadcast(offsets.select(label, "_b", "_off")), [label, "_b"]) \
        .withColumn("_pos", F.col("_i") + F.col("_off"))
    classes = offsets.groupBy(label).agg(F.max("_class_size").alias("_size"))
    # One row per class: the class table is tiny, so a global window over it is cheap.
    classes = classes.withColumn("_ci", F.row_number().over(Window.orderBy(label)) - 1) \
        .withColumn("_start", F.sum("_size").over(Window.orderBy(label)) - F.col("_size"))
    if n < 0:
        return numbered.join(F.broadcast(classes.select(label, "_start")), label) \
            .select((F.col("_start") + F.col("_pos")).cast("long").alias("draw"), key, label)
    k = classes.count()
    draws = df.sparkSession.range(n).withColumnRenamed("id", "draw") \
        .withColumn("_ci", F.pmod(F.xxhash64(F.lit(seed), F.col("draw"), F.lit("class")), F.lit(k))) \
        .join(F.broadcast(classes), "_ci") \
        .withColumn("_pos", F.pmod(F.xxhash64(F.lit(seed), F.col("draw"), F.lit("row")), F.col("_size")))
    return draws.join(numbered.select(label, "_pos", key), [label, "_pos"]).select("draw", key, label)


# ------------------------------------------------------------------ feature preparation

def conform_features(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Model-safe names ('.' becomes '_') and numeric features as DOUBLE."""
    out = []
    for f in df.schema.fields:
        name = f.name.replace(".", "_")
        c = F.col(f"`{f.name}`")
        if f.name not in keep and isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.FloatType,
                                                          T.DoubleType, T.DecimalType)):
            c = c.cast("double")
        out.append(c.alias(name))
    return df.select(*out)


def impute_values(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> dict:
    """Column means (numbers) and most frequent values (text, ties to the smallest)."""
    fills = {}
    if numeric:
        row = df.agg(*[F.avg(c).alias(c) for c in numeric]).first()
        fills.update({c: row[c] for c in numeric if row[c] is not None})
    if text:
        stack = ", ".join(f"'{c}', `{c}`" for c in text)
        pairs = df.selectExpr(f"stack({len(text)}, {stack}) AS (_col, _val)").where(F.col("_val").isNotNull())
        freq = pairs.groupBy("_col", "_val").agg(F.count(F.lit(1)).alias("_n"))
        top = freq.groupBy("_col").agg(F.max("_n").alias("_n"))
        modes = freq.join(top, ["_col", "_n"]).groupBy("_col").agg(F.min("_val").alias("_val"))
        for r in modes.collect():  # one row per text column
            fills[r["_col"]] = r["_val"]
    return fills


def impute(df: DataFrame, numeric: Sequence[str], text: Sequence[str], fills: dict | None = None) -> DataFrame:
    fills = fills if fills is not None else impute_values(df, numeric, text)
    # Only nulls are filled; NaN is a value.
    return df.withColumns({c: F.coalesce(c, F.lit(v).cast(df.schema[c].dataType))
                           for c, v in fills.items() if c in df.columns and v is not None})


def encoding_pipeline(numeric: Sequence[str], text: Sequence[str], levels: dict[str, int],
                      out: str = "features", keep_unseen: bool = False) -> Pipeline:
    """Two-valued texts become one 0/1 slot (1 for the greater value); other texts
    one slot per level, levels in binary order, none dropped.

    With ``keep_unseen`` (for scoring rows the fit never saw) each one-hot block
    gains a last slot that marks an unseen or missing value; a 0/1 slot is 0 for these."""
    stages, inputs = [], list(numeric)
    for c in text:
        idx = f"_{c}_idx"
        stages.append(StringIndexer(inputCol=c, outputCol=idx, stringOrderType="alphabetAsc", handleInvalid="keep"))
        if levels[c] == 2:
            stages.append(SQLTransformer(
                statement=f"SELECT *, CAST(`{idx}` = 1 AS DOUBLE) AS `_{c}_flag` FROM __THIS__"))
            inputs.append(f"_{c}_flag")
        else:
            stages.append(OneHotEncoder(inputCol=idx, outputCol=f"_{c}_oh", dropLast=True,
                                        handleInvalid="keep" if keep_unseen else "error"))
            inputs.append(f"_{c}_oh")
    stages.append(VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep"))
    return Pipeline(stages=stages)


def text_levels(df: DataFrame, text: Sequence[str]) -> dict[str, int]:
    """Number of distinct non-null values of each text column (one pass)."""
    row = df.agg(*[F.count_distinct(c).alias(c) for c in text]).first()
    return {c: row[c] for c in text}


def slot_names(model: PipelineModel, numeric: Sequence[str], text: Sequence[str], levels: dict[str, int],
               keep_unseen: bool = False) -> list[str]:
    names = list(numeric)
    indexers = {s.getInputCol(): s for s in model.stages if hasattr(s, "labels")}
    for c in text:
        labels = list(indexers[c].labels)
        if levels[c] == 2:
            names.append(f"{c}={labels[1]}")  # 1 marks the greater of the two values
        else:
            names.extend(f"{c}={v}" for v in labels)
            if keep_unseen:
                names.append(f"{c}=<unseen>")
    return names


def encode_features(df: DataFrame, numeric: Sequence[str], text: Sequence[str], label: str,
                    positive: str = "yes") -> tuple[DataFrame, PipelineModel, list[str]]:
    """Fit the encoding on ``df`` and return (encoded rows, fitted model, slot names)."""
    levels = text_levels(df, text)
    model = encoding_pipeline(numeric, text, levels).fit(df)
    names = slot_names(model, numeric, text, levels)
    enc = model.transform(df).withColumn("label", (F.col(label) == positive).cast("double"))
    return enc, model, names


# ------------------------------------------------------------------ models

def candidates(seed: int = 7) -> dict:
    return {
        "logistic_regression": LogisticRegression(maxIter=100, regParam=0.05, elasticNetParam=0.5),
        "decision_tree": DecisionTreeClassifier(maxDepth=4, seed=seed),
        "random_forest": RandomForestClassifier(numTrees=200, maxDepth=5, seed=seed),
        "gradient_boosted_trees": GBTClassifier(maxIter=50, maxDepth=2, stepSize=0.1, seed=seed),
    }


def positive_probability(df: DataFrame, col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def binary_auc(scored: DataFrame, score: str, label: str = "label") -> float:
    """Exact area under the ROC curve (tied scores count one half)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC",
                                       numBins=0)
    return ev.evaluate(scored)


def select_model(train: DataFrame, valid: DataFrame, blocked: Sequence[str] = (), total_seconds: float = 0.3 * 3600,
                 per_model_seconds: float = 300, target: float = 0.9984, seed: int = 7):
    """Fits each candidate on ``train`` and ranks them by validation AUC.

    Stops when the total time is spent or a candidate reaches ``target``.  A fit that
    exceeds its own time is cancelled and left out.  Returns (leaderboard rows, the
    model of rank 1) and fails when no candidate finished in time.
    """
    board, models = [], {}
    start = time.perf_counter()
    for name, est in candidates(seed).items():
        if name in blocked:
            continue
        left = total_seconds - (time.perf_counter() - start)
        if left <= 0:
            break
        t0 = time.perf_counter()
        model = _fit_within(est.setFeaturesCol("features").setLabelCol("label"), train, min(left, per_model_seconds))
        if model is None:
            continue
        secs = time.perf_counter() - t0
        auc = binary_auc(model.transform(valid), "probability")
        board.append((name, float(auc), float(secs)))
        models[name] = model
        if auc >= target:
            break
    if not board:
        raise TimeoutError("no model was fitted within the time limits; raise them or train on fewer rows")
    board.sort(key=lambda r: (-r[1], r[0]))
    return [(i + 1, *r) for i, r in enumerate(board)], models[board[0][0]]


def _fit_within(estimator, train: DataFrame, seconds: float):
    """The fitted model, or None if its jobs had to be cancelled at the time limit."""
    context, group = train.sparkSession.sparkContext, f"fit-{uuid.uuid4().hex}"
    late = threading.Event()

    def stop():
        late.set()
        context.cancelJobGroup(group)
    timer = threading.Timer(seconds, stop)
    context.setJobGroup(group, "model selection")
    timer.start()
    try:
        model = estimator.fit(train)
        return None if late.is_set() else model
    except Exception:
        if late.is_set():
            return None
        raise
    finally:
        timer.cancel()
        context.setLocalProperty("spark.jobGroup.id", None)


# ------------------------------------------------------------------ evaluation

def classification_metrics(scored: DataFrame, y: str = "y", positive: str = "yes", prob: str = "probability_yes",
                           pred: str = "prediction") -> DataFrame:
    """rows, accuracy, log loss (clipped) and AUC of the positive-class probability."""
    eps = 1e-15
    p = F.when(F.col(y) == positive, F.col(prob)).otherwise(F.lit(1.0) - F.col(prob))
    p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    base = scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col(pred) == F.col(y)).cast("double")).alias("accuracy"),
                      F.avg(-F.log(p)).alias("log_loss"))
    auc = binary_auc(scored.withColumn("_label", (F.col(y) == positive).cast("double"))
                     .withColumn("_score", F.col(prob)), "_score", "_label")
    return base.withColumn("weighted_auc", F.lit(auc).cast("double"))


def linear_importance(encoded: DataFrame, weights: Sequence[float], names: Sequence[str],
                      features: str = "features") -> DataFrame:
    """Mean |w * (x - mean)| per slot over the rows, and per raw feature the sum of its slots."""
    means = encoded.select(Summarizer.mean(F.col(features))).first()[0]
    away = F.zip_with(vector_to_array(F.col(features)), F.array(*[F.lit(float(m)) for m in means]),
                      lambda x, mean: F.abs(x - mean))
    spread = encoded.select(array_to_vector(away).alias("away")).select(Summarizer.mean(F.col("away"))).first()[0]
    enc = encoded.sparkSession.createDataFrame(
        [(name, name.split("=")[0], float(abs(w) * d)) for name, w, d in zip(names, weights, spread)],
        "feature string, raw string, importance double")
    raw = enc.groupBy(F.col("raw").alias("feature")).agg(F.sum("importance").alias("importance"))
    both = enc.select(F.lit("encoded").alias("level"), "feature", "importance") \
        .unionByName(raw.select(F.lit("raw").alias("level"), "feature", "importance"))
    rank = F.row_number().over(Window.partitionBy("level").orderBy(F.col("importance").desc(), "feature"))
    return both.withColumn("rank", rank.cast("int"))


def vector_summary(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """n, mean, population stddev, min, max and an equal-width histogram of all elements."""
    vals = df.select(F.explode(F.col(col)).alias("v")).where(F.col("v").isNotNull()) \
        .select(F.col("v").cast("double").alias("v"))
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return df.sparkSession.createDataFrame(
            [(0, None, None, None, None, [0] * bins)],
            "n long, mean double, stddev double, min_value double, max_value double, histogram array<long>")
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    return vals.agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("stddev"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"),
        F.array(*[F.count_if(b == i) for i in range(bins)]).alias("histogram"))


def argmax_label(c: str, first: int = 4) -> Column:
    """Position (0-based) of the largest of the first ``first`` elements, ties to the lower."""
    head = F.slice(F.col(c), 1, first)
    return (F.array_position(head, F.array_max(head)) - 1).cast("int")
