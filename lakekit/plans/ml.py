"""Contact-campaign classification and vector/image jobs on MLlib.

The contact flow is: conform -> impute -> encode -> stable split -> model selection
-> saved pipeline -> batch scoring -> metrics / error analysis / importance.  The
fitted preparation and the chosen model are saved together as one pipeline, keyed
by the input files, and later jobs load it from storage instead of refitting.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators import ml
from lakekit.session import checkpoint_root, job, work_dir
from lakekit.sources.files import scan_binary
from lakekit.sources.tables import read_table, table_path

KEY, LABEL = "contact_id", "y"
MODEL_FORMAT = "contacts-pipeline-3"  # part of the saved model's key; change when the preparation changes
NUMERIC = ["age", "duration", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
           "cons_conf_idx", "euribor3m", "nr_employed"]
TEXT = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "day_of_week",
        "poutcome"]
#: Rows that one task goes through in each training step.
ROWS_PER_TASK = 20_000


def _contacts(spark, root) -> DataFrame:
    return read_table(spark, root, "campaign_contacts")


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, LABEL)]


# ------------------------------------------------------------------ preparation jobs

@job
def contacts_stable_split(spark: SparkSession, root: str, val_pct: float = 10, test_pct: float = 10) -> DataFrame:
    """Train / validation / test assignment from a hash of the contact id."""
    return ml.stable_split(_contacts(spark, root), KEY, val_pct, test_pct).select(KEY, LABEL, "split")


@job
def contacts_inject_missing(spark: SparkSession, root: str, rate: float = 0.75, seed: int = 0) -> DataFrame:
    """Blank one feature in about three quarters of the rows, reproducibly."""
    df = _contacts(spark, root)
    return ml.inject_missing(df, KEY, feature_columns(df), rate, seed)


@job
def contacts_conform_features(spark: SparkSession, root: str) -> DataFrame:
    """Model-safe names and DOUBLE numeric features."""
    return ml.conform_features(_contacts(spark, root), keep=[KEY, LABEL])


def _imputed(spark, root):
    conformed = ml.conform_features(_contacts(spark, root), keep=[KEY, LABEL])
    return ml.impute(conformed, NUMERIC, TEXT)


@job
def contacts_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill numbers with the column mean and text with the most frequent value."""
    return _imputed(spark, root)


@job
def contacts_encode_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature vector and 0/1 label; two-valued texts as one flag, others one-hot."""
    enc, _, names = ml.encode_features(_imputed(spark, root), NUMERIC, TEXT, LABEL)
    return enc.select(KEY, "features", "label", F.array(*[F.lit(n) for n in names]).alias("slot_names"))


@job
def contacts_feature_summary(spark: SparkSession, root: str, category_cutoff: int = 40) -> DataFrame:
    """Kind, distinct values, nulls and statistics of each contact feature."""
    df = _contacts(spark, root)
    feats = feature_columns(df)
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in feats)
    distinct = df.selectExpr(f"stack({len(feats)}, {stack}) AS (feature, v)").where(F.col("v").isNotNull()) \
        .distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_count"))
    numeric = [c for c in feats if types[c] not in ("string",)]
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in feats],
                   *[F.avg(c).alias(f"m_{c}") for c in numeric], *[F.min(c).cast("double").alias(f"lo_{c}") for c in numeric],
                   *[F.max(c).cast("double").alias(f"hi_{c}") for c in numeric])
    rows = []
    for c in feats:
        num = c in numeric
        rows.append(f"'{c}', '{types[c]}', `n_{c}`, " + (f"`m_{c}`, `lo_{c}`, `hi_{c}`" if num else
                                                           "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"))
    long = stats.selectExpr(f"stack({len(feats)}, {', '.join(rows)}) AS (feature, type, null_count, mean, min_value, max_value)")
    out = long.join(distinct, "feature", "left").withColumn("distinct_count", F.coalesce("distinct_count", F.lit(0)).cast("long"))
    categorical = (F.col("type") == "string") | (F.col("type").isin("integer", "long") & (F.col("distinct_count") <= category_cutoff))
    return out.select(
        "feature", F.when(categorical, "categorical").otherwise("numeric").alias("kind"), "distinct_count",
        F.col("null_count").cast("long"),
        F.when(categorical, F.lit(None).cast("double")).otherwise(F.col("mean")).alias("mean"),
        F.when(categorical, F.lit(None).cast("double")).otherwise(F.col("min_value")).alias("min_value"),
        F.when(categorical, F.lit(None).cast("double")).otherwise(F.col("max_value")).alias("max_value"),
        F.when(categorical & (F.col("distinct_count") == 2), "binary flag")
        .when(categorical, "one-hot, all levels, mode imputation")
        .otherwise("mean imputation").alias("transform"))


@job
def contacts_balanced_sample(spark: SparkSession, root: str, n: int = 10_000, seed: int = 0) -> DataFrame:
    """Class-balanced sample with replacement (a sampling operator)."""
    return ml.balanced_sample(_contacts(spark, root), LABEL, KEY, n, seed)


# ------------------------------------------------------------------ model training and scoring

def _model_dir(spark: SparkSession, root: str) -> str:
    """Storage folder for the saved pipeline, keyed by the identity of all input files."""
    src = table_path(root, "campaign_contacts")
    meta = scan_binary(spark, src, with_content=False).agg(
        F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    digest = hashlib.sha1(json.dumps([MODEL_FORMAT, *[str(x) for x in meta]]).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/lakekit/models/contacts-{digest}"


def _newest_child(spark: SparkSession, path: str) -> str | None:
    """The most recently written sub-folder of ``path`` holding a finished model."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    done = [st for st in fs.listStatus(p)
            if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_fills"))]
    if not done:
        return None
    return max(done, key=lambda st: st.getModificationTime()).getPath().toString()


def spread_rows(df: DataFrame, key: str, per_task: int) -> DataFrame:
    """The rows dealt over all cores, in tasks of ``per_task`` rows at most; as they are if one task is enough.

    A compact table can be a single piece of a file, which would leave all training to one core.
    """
    tasks = -(-df.count() // per_task)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), key) if tasks > 1 else df


def train_contacts(spark: SparkSession, root: str, blocked=(), total_seconds: float = 0.3 * 3600,
                   per_model_seconds: float = 300, target: float = 0.9984):
    """Prepare, split, select a model and save preparation + model as one pipeline.

    Each training writes a new folder below the input's model key (nothing is
    overwritten).  Returns (leaderboard DataFrame, saved model path).
    """
    conformed = ml.conform_features(_contacts(spark, root), keep=[KEY, LABEL])
    split = ml.stable_split(conformed, KEY)
    train_rows = split.where(F.col("split") == "train")
    fills = ml.impute_values(train_rows, NUMERIC, TEXT)
    filled = ml.impute(split, NUMERIC, TEXT, fills)
    levels = ml.text_levels(filled.where(F.col("split") == "train"), TEXT)
    prep = ml.encoding_pipeline(NUMERIC, TEXT, levels, keep_unseen=True).fit(filled.where(F.col("split") == "train"))
    enc = prep.transform(filled).select(KEY, "split", "features", (F.col(LABEL) == "yes").cast("double").alias("label"))
    enc = spread_rows(enc, KEY, ROWS_PER_TASK).cache()
    board, best = ml.select_model(enc.where(F.col("split") == "train"), enc.where(F.col("split") == "validation"),
                                  blocked, total_seconds, per_model_seconds, target)
    path = f"{_model_dir(spark, root)}/{uuid.uuid4().hex}"
    PipelineModel(stages=[*prep.stages, best]).write().save(f"{path}/pipeline")
    spark.createDataFrame([(json.dumps(fills),)], "fills string").write.json(f"{path}/_fills")
    enc.unpersist()
    lb = spark.createDataFrame(board, "rank int, model_name string, weighted_auc double, train_seconds double")
    return lb, path


def saved_contacts_model(spark: SparkSession, root: str) -> tuple[PipelineModel, dict]:
    """The newest saved pipeline for this input (trained first when there is none)."""
    path = _newest_child(spark, _model_dir(spark, root))
    if path is None:
        _, path = train_contacts(spark, root)
    fills = json.loads(spark.read.json(f"{path}/_fills").first()["fills"])
    return PipelineModel.load(f"{path}/pipeline"), fills


def score_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Every contact scored with the saved pipeline (training statistics applied)."""
    model, fills = saved_contacts_model(spark, root)
    df = ml.conform_features(_contacts(spark, root), keep=[KEY, LABEL])
    scored = model.transform(ml.impute(df, NUMERIC, TEXT, fills))
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("probability_yes", p) \
        .withColumn("prediction", F.when(F.col("probability_yes") >= 0.5, "yes").otherwise("no"))


@job
def contacts_select_model(spark: SparkSession, root: str, blocked=(), total_seconds: float = 0.3 * 3600,
                          per_model_seconds: float = 300, target: float = 0.9984) -> DataFrame:
    """Leaderboard of classifier kinds by validation AUC; the best is saved."""
    lb, _ = train_contacts(spark, root, blocked, total_seconds, per_model_seconds, target)
    return lb


@job
def contacts_score_batch(spark: SparkSession, root: str) -> DataFrame:
    """Predicted outcome and probability of yes per contact, from the saved model."""
    return score_contacts(spark, root).select(KEY, LABEL, "prediction", "probability_yes")


@job
def contacts_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, log loss and AUC of scored contacts on the test split."""
    scored = ml.stable_split(score_contacts(spark, root), KEY).where(F.col("split") == "test")
    return ml.classification_metrics(scored.select(LABEL, "prediction", "probability_yes"))


@job
def contacts_error_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Truth against prediction counts; misclassified rows are written for review."""
    scored = score_contacts(spark, root)
    contact_cols = _contacts(spark, root).columns
    path = work_dir(spark, "contacts-scored")  # so that the model runs once
    scored.select(*[F.col(f"`{c}`") for c in contact_cols if c in scored.columns],
                  "prediction", "probability_yes").write.parquet(path)
    scored = spark.read.parquet(path)
    scored.where(F.col("prediction") != F.col(LABEL)).write.parquet(work_dir(spark, "contacts-misclassified"))
    return scored.groupBy(LABEL, "prediction").agg(F.count(F.lit(1)).alias("row_count"))


@job
def contacts_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Global importance of encoded slots and raw features under a linear model."""
    enc, _, names = ml.encode_features(_imputed(spark, root), NUMERIC, TEXT, LABEL)
    enc = ml.stable_split(enc, KEY)
    lr = LogisticRegression(maxIter=100, regParam=0.001, standardization=True).fit(enc.where(F.col("split") == "train"))
    return ml.linear_importance(enc, list(lr.coefficients.toArray()), names)


# ------------------------------------------------------------------ vectors

def with_argmax_label(emb: DataFrame) -> DataFrame:
    return emb.withColumn("label", ml.argmax_label("embedding"))


def usable_vectors(df: DataFrame, col: str = "embedding") -> tuple[DataFrame, DataFrame, int]:
    """Split rows into (usable, unusable, dimension): a usable vector is non-null, has
    no null element and has the most common length."""
    dim = df.where(F.col(col).isNotNull()).groupBy(F.size(col).alias("n")).count() \
        .orderBy(F.col("count").desc(), F.col("n").desc()).first()
    dim = dim["n"] if dim else 0
    ok = F.col(col).isNotNull() & (F.size(col) == dim) & F.forall(col, lambda x: x.isNotNull())
    return df.where(ok), df.where(~F.coalesce(ok, F.lit(False))), dim


@job
def embeddings_softmax_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial softmax on fixed vectors; held-out predictions (model saved).

    Rows whose vector is missing or malformed are kept in the output without a
    prediction."""
    emb = ml.stable_split(with_argmax_label(read_table(spark, root, "embeddings")), "vec_id")
    good, bad, _ = usable_vectors(emb)
    good = good.withColumn("features", array_to_vector("embedding"))
    model = LogisticRegression(family="multinomial", maxIter=200, regParam=0.0).fit(good.where(F.col("split") == "train"))
    model.write().save(work_dir(spark, "embeddings-softmax"))
    test = model.transform(good.where(F.col("split") == "test")).select(
        "vec_id", "label", F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability").alias("probabilities"))
    missing = bad.where(F.col("split") == "test").select(
        "vec_id", "label", F.lit(None).cast("int").alias("prediction"),
        F.lit(None).cast("array<double>").alias("probabilities"))
    return test.unionByName(missing)


@job
def embeddings_vector_summary(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Statistics and histogram over all elements of all vectors."""
    return ml.vector_summary(read_table(spark, root, "embeddings"), "embedding", bins)


def train_digits(pixels: DataFrame, save_to: str, layers=(300, 100), epochs: int = 20, batch: int = 50,
                 rate: float = 0.01, classes: int = 4, seed: int = 7) -> DataFrame:
    """Feed-forward network on pixel vectors; returns test predictions.

    ``pixels`` has (vec_id, label, pixels, split).  MLlib's network uses sigmoid
    hidden layers and a softmax output; it is trained with L-BFGS over full
    blocks of ``batch`` rows, for ``epochs`` x 10 iterations.
    """
    df = pixels.withColumn("features", array_to_vector("pixels")).withColumn("label_d", F.col("label").cast("double"))
    n_in = len(df.select("pixels").first()["pixels"])
    mlp = MultilayerPerceptronClassifier(layers=[n_in, *layers, classes], blockSize=batch, maxIter=epochs * 10,
                                         stepSize=rate, seed=seed, labelCol="label_d")
    model = mlp.fit(spread_rows(df.where(F.col("split") == "train"), "vec_id", ROWS_PER_TASK))
    model.write().save(save_to)
    return model.transform(df.where(F.col("split") == "test")).select(
        "vec_id", "label", F.col("prediction").cast("int").alias("prediction"))


# ------------------------------------------------------------------ embeddings cache

def refresh_embeddings(items: DataFrame, cache: DataFrame, model_id: str, dimension: int, fn,
                       cache_path: str | None = None) -> DataFrame:
    """Vectors for every item under ``model_id``: valid cached entries are kept, the
    rest (missing, wrong length, null elements) are computed with ``fn`` (a
    pandas Series-of-arrays -> Series-of-arrays function) in Arrow batches.

    Returns one row per item id; of an id with several contents the least one counts.
    New and repaired entries are appended to ``cache_path`` when given.  A vector that
    ``fn`` returns with a wrong length or a null is returned but not cached.
    """
    spark = items.sparkSession

    def usable(df):
        return df.where((F.col("model_id") == model_id) & (F.size("vector") == dimension)
                        & F.forall("vector", lambda x: x.isNotNull()))

    items = items.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    valid = usable(cache).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    kept = items.select("vec_id").join(valid, "vec_id").select("vec_id", F.lit(model_id).alias("model_id"), "vector",
                                                              F.lit(False).alias("computed"))
    todo = items.join(valid.select("vec_id"), "vec_id", "left_anti")
    compute = F.pandas_udf(fn, "array<float>")
    fresh = todo.select("vec_id", F.lit(model_id).alias("model_id"), compute(F.col("embedding")).alias("vector"),
                        F.lit(True).alias("computed"))
    if cache_path:
        base = work_dir(spark, "refreshed-vectors")
        kept.unionByName(fresh).write.parquet(base)  # before the cache changes
        result = spark.read.parquet(base)
        usable(result.where("computed")).select("vec_id", "model_id", "vector") \
            .write.mode("append").parquet(cache_path)
        return result
    return kept.unionByName(fresh)


# ------------------------------------------------------------------ the same results in plain SQL (DuckDB dialect)

STABLE_SPLIT_SQL = """
WITH h AS (SELECT contact_id, y,
             (('0x' || right(sha1(CAST(contact_id AS VARCHAR)), 7))::BIGINT % 134217728) * 100.0 / 134217727 AS p
           FROM campaign_contacts)
SELECT contact_id, y, CASE WHEN p < 10 THEN 'validation' WHEN p < 20 THEN 'test' ELSE 'train' END AS split FROM h
"""

CONFORM_FEATURES_SQL = """
SELECT contact_id, CAST(age AS DOUBLE) AS age, job, marital, education, "default", housing, loan, contact,
       month, day_of_week, CAST(duration AS DOUBLE) AS duration, CAST(campaign AS DOUBLE) AS campaign,
       CAST(pdays AS DOUBLE) AS pdays, CAST(previous AS DOUBLE) AS previous, poutcome, emp_var_rate,
       cons_price_idx, cons_conf_idx, euribor3m, nr_employed, y
FROM campaign_contacts
"""

IMPUTE_SQL = f"""
WITH c AS ({CONFORM_FEATURES_SQL}),
means AS (SELECT {', '.join(f'avg({n}) AS {n}' for n in NUMERIC)} FROM c),
""" + ",\n".join(
    f"mode_{t} AS (SELECT \"{t}\" AS v FROM c WHERE \"{t}\" IS NOT NULL GROUP BY \"{t}\" "
    f"ORDER BY count(*) DESC, \"{t}\" LIMIT 1)" for t in TEXT) + """
SELECT c.contact_id, """ + ", ".join(
    [f"coalesce(c.{n}, (SELECT {n} FROM means)) AS {n}" if n in NUMERIC else
     f"coalesce(c.\"{n}\", (SELECT v FROM mode_{n})) AS \"{n}\""
     for n in ["age", "job", "marital", "education", "default", "housing", "loan", "contact", "month",
               "day_of_week", "duration", "campaign", "pdays", "previous", "poutcome", "emp_var_rate",
               "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed"]]) + """, c.y
FROM c
"""
