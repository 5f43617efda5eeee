"""Tip model: a linear regression of tip amount on seven trip features.

Features: four numbers (passenger_count, trip_distance, fare_amount,
tolls_amount; a NULL is replaced by the training mean) and three categories
(PULocationID, DOLocationID, payment_type as text; unseen and NULL values get
their own slot).  The MLlib pipeline is Imputer -> StringIndexer ->
OneHotEncoder -> VectorAssembler -> LinearRegression; fitting is a few
distributed aggregations (means, category counts, then the normal equations
as one tree aggregate of a feature-sized matrix), so training cost grows with
rows only through scans.

Rows are split about 80/20 into train and eval by a hash of the row's
content, so the split is deterministic and identical rows share a split.
The trained model is saved under the output root and recorded as the one in
service for its source files; prediction, evaluation, explanation, export and
scoring load it from there.
"""

from __future__ import annotations

import random
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.columns import code_text
from ridelake.operators.quantiles import exact_median
from ridelake.operators.sinks import publish_table
from ridelake.operators.versions import remember, remembered, source_state
from ridelake.session import run_folder
from ridelake.sources.tables import read_trips, table_path

LABEL = "tip_amount"
MODEL, TUNED_MODEL = "tip-model", "tip-model-tuned"
NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL = ["PULocationID", "DOLocationID", "payment_type"]
FEATURE_COLUMNS = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type",
                   "fare_amount", "tolls_amount"]
INPUT_COLUMNS = FEATURE_COLUMNS + [LABEL]
TRAIN_PERCENT = 80
L2_CANDIDATES = [0.0, 0.1, 1.0, 10.0]
L1_RANGE = (0.0, 20.0)


# ---------------------------------------------------------------------------
# Input.


def tip_feature_table(yellow: DataFrame) -> DataFrame:
    """Typed model input: yellow rows with a nonzero fare; codes become category text."""
    return yellow.filter(F.col("fare_amount").isNotNull() & (F.col("fare_amount") != 0)).select(
        F.col("passenger_count").cast("double"), F.col("trip_distance").cast("double"),
        code_text("PULocationID").alias("PULocationID"), code_text("DOLocationID").alias("DOLocationID"),
        code_text("payment_type").alias("payment_type"), F.col("fare_amount").cast("double"),
        F.col("tolls_amount").cast("double"), F.col("tip_amount").cast("double"))


def training_input(features: DataFrame) -> DataFrame:
    return features.filter(F.col(LABEL).isNotNull())


def split_column(df: DataFrame) -> F.Column:
    """``train`` or ``eval`` from a hash of all input columns (about 80/20)."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(100))
    return F.when(bucket < TRAIN_PERCENT, F.lit("train")).otherwise(F.lit("eval"))


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_column(df.select(*INPUT_COLUMNS)))


# ---------------------------------------------------------------------------
# Model.


def tip_pipeline(reg_param: float = 0.0, elastic_net: float = 0.0) -> Pipeline:
    imputed = [f"{c}_imputed" for c in NUMERIC]
    indexed = [f"{c}_index" for c in CATEGORICAL]
    encoded = [f"{c}_onehot" for c in CATEGORICAL]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                         regParam=reg_param, elasticNetParam=elastic_net, standardization=True),
    ])


def penalties(l1: float, l2: float) -> tuple[float, float]:
    """Spark's (regParam, elasticNetParam) for separate L1 and L2 weights."""
    total = l1 + l2
    return total, (l1 / total if total > 0 else 0.0)


def fit(train: DataFrame, l1: float = 0.0, l2: float = 0.0) -> PipelineModel:
    reg, mix = penalties(l1, l2)
    return tip_pipeline(reg, mix).fit(train.select(*INPUT_COLUMNS))


def predict(model: PipelineModel, df: DataFrame, out: str = "predicted_tip_amount") -> DataFrame:
    """``df`` plus the model's prediction in ``out``; intermediate columns are dropped."""
    cols = df.columns
    return model.transform(df).select(*cols, F.col("prediction").alias(out))


def train_and_keep(spark: SparkSession, source_dir: str, folder: str | None = None) -> PipelineModel:
    """Train the tip model on the train split of the yellow files and put it into service for them.

    It is saved in ``folder`` (default: a new one), and recorded only when complete; earlier models stay.
    """
    source = table_path(source_dir, "yellow_trips")
    state, folder = source_state(spark, source), folder or run_folder(spark, MODEL)
    train = _data(spark, source_dir).filter(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit(train)
    finally:
        train.unpersist()
    model.write().save(folder)
    remember(spark, MODEL, source, state, path=folder)
    return model


def trained_model(spark: SparkSession, source_dir: str, folder: str | None = None) -> PipelineModel:
    """The tip model in ``folder`` when named, else the one in service for the yellow files.

    One is trained, and kept for later jobs, where there is none yet or files were added or changed since.
    """
    known = {"path": folder} if folder else remembered(spark, MODEL, table_path(source_dir, "yellow_trips"))
    return PipelineModel.load(known["path"]) if known else train_and_keep(spark, source_dir)


# ---------------------------------------------------------------------------
# Metrics.


def split_metrics(model: PipelineModel, data: DataFrame) -> DataFrame:
    """Per split: rows, mean absolute error, baseline error (train mean tip) and R2."""
    scored = predict(model, data, "p")
    train_mean = data.filter(F.col("split") == "train").agg(F.avg(LABEL)).first()[0]
    y, p = F.col(LABEL), F.col("p")
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(y - p)).alias("mean_absolute_error"),
                 F.avg(F.abs(y - F.lit(train_mean))).alias("baseline_mean_absolute_error"),
                 (1 - F.avg((y - p) ** 2) / F.var_pop(y)).alias("r2")))


def evaluation(scored: DataFrame, label: str = LABEL, prediction: str = "p") -> DataFrame:
    """Regression metrics of ``prediction`` against ``label`` (one row).

    The moments come from one aggregate; the median absolute error is exact
    and computed without gathering the errors into one task.  The scored rows
    are persisted for the few passes this takes.
    """
    y, p = F.col(label), F.col(prediction)
    err = y - p
    log_err = F.log1p(F.greatest(y, F.lit(0.0))) - F.log1p(F.greatest(p, F.lit(0.0)))
    rows = scored.select(y.alias("y"), p.alias("p"), err.alias("e"), log_err.alias("le"),
                         F.abs(err).alias("ae")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m = rows.agg(
            F.avg("ae").alias("mae"), F.avg(F.col("e") ** 2).alias("mse"),
            F.avg(F.col("le") ** 2).alias("msle"), F.var_pop("y").alias("vy"),
            F.var_pop("e").alias("ve")).first()
        median = exact_median(rows, "ae")
    finally:
        rows.unpersist()
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in (
        "mean_absolute_error", "mean_squared_error", "mean_squared_log_error", "median_absolute_error",
        "r2_score", "explained_variance")])
    values = (m.mae, m.mse, m.msle, median, 1 - m.mse / m.vy, 1 - m.ve / m.vy)
    return scored.sparkSession.createDataFrame([values], schema)


def feature_info(data: DataFrame) -> DataFrame:
    """Per feature: numeric summary or category count, and NULL count (seven rows).

    Moments, category counts and NULL counts come from one aggregate; each
    numeric median is exact and computed without gathering a column into one
    task.  The input is persisted for those passes.
    """
    data = data.select(*FEATURE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        aggs = []
        for c in NUMERIC:
            aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.avg(c).alias(f"{c}__mean"),
                     F.stddev_samp(c).alias(f"{c}__stddev")]
        for c in CATEGORICAL:
            aggs.append(F.count_distinct(c).alias(f"{c}__categories"))
        for c in FEATURE_COLUMNS:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        stats = data.agg(*aggs).first()
        medians = {c: exact_median(data, c) for c in NUMERIC}
    finally:
        data.unpersist()
    rows = []
    for c in FEATURE_COLUMNS:
        if c in NUMERIC:
            rows.append((c, _float(stats[f"{c}__min"]), _float(stats[f"{c}__max"]), stats[f"{c}__mean"],
                         medians[c], stats[f"{c}__stddev"], None, stats[f"{c}__nulls"]))
        else:
            rows.append((c, None, None, None, None, None, stats[f"{c}__categories"], stats[f"{c}__nulls"]))
    schema = ("input string, min double, max double, mean double, median double, stddev double, "
              "category_count bigint, null_count bigint")
    return data.sparkSession.createDataFrame(rows, schema)


def _float(v):
    return None if v is None else float(v)


# ---------------------------------------------------------------------------
# Explanations.


def _slots(model: PipelineModel) -> dict[str, tuple[int, int]]:
    """Start and length of each source feature inside the assembled vector."""
    encoder = model.stages[2]
    sizes = [1] * len(NUMERIC) + [s for s in encoder.categorySizes]
    sizes = sizes[:len(NUMERIC)] + [s + (1 if encoder.getHandleInvalid() == "keep" else 0)
                                    - (1 if encoder.getDropLast() else 0) for s in sizes[len(NUMERIC):]]
    out, start = {}, 0
    for name, size in zip(NUMERIC + CATEGORICAL, sizes):
        out[name] = (start, size)
        start += size
    if start != model.stages[-1].numFeatures:
        raise ValueError(f"feature slots ({start}) do not match the model ({model.stages[-1].numFeatures})")
    return out


def contributions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus the prediction and each feature's share of it (``c_<feature>``).

    A number contributes its coefficient times its (imputed) value; a category
    contributes the coefficient of its one-hot slot, looked up by the row's
    category index (0 for the dropped slot of unseen or NULL values).  Each is
    a constant-time expression per row; no feature vector is expanded.
    """
    coef = model.stages[-1].coefficients.toArray().tolist()
    slots = _slots(model)
    scored = model.transform(df)
    cols = {}
    for name in NUMERIC:
        start, _ = slots[name]
        cols[f"c_{name}"] = F.col(f"{name}_imputed") * F.lit(float(coef[start]))
    for name in CATEGORICAL:
        start, size = slots[name]
        weights = F.array(*[F.lit(float(w)) for w in coef[start:start + size]])
        cols[f"c_{name}"] = F.coalesce(F.get(weights, F.col(f"{name}_index").cast("int")), F.lit(0.0))
    return scored.select(*df.columns, F.col("prediction").alias("predicted_tip_amount"),
                         *[v.alias(k) for k, v in cols.items()])


def explain(model: PipelineModel, data: DataFrame, train: DataFrame, top_k: int = 3) -> DataFrame:
    """Predictions with a baseline and the ``top_k`` largest attributions per row.

    A feature's attribution is its contribution minus its mean contribution
    over the training rows; the baseline is the mean training prediction, so
    the attributions of all seven features add up to prediction - baseline.
    """
    names = NUMERIC + CATEGORICAL
    means = contributions(model, train).agg(
        F.avg("predicted_tip_amount").alias("baseline"),
        *[F.avg(f"c_{n}").alias(n) for n in names]).first()
    scored = contributions(model, data).withColumn("baseline_prediction_value", F.lit(means["baseline"]))
    entries = F.array(*[F.struct(
        (-F.abs(F.col(f"c_{n}") - F.lit(means[n]))).alias("k"), F.lit(n).alias("feature"),
        (F.col(f"c_{n}") - F.lit(means[n])).alias("attribution")) for n in sorted(names)])
    top = F.transform(F.slice(F.sort_array(entries), 1, top_k),
                      lambda e: F.struct(e["feature"].alias("feature"), e["attribution"].alias("attribution")))
    return scored.select(*data.columns, "predicted_tip_amount", "baseline_prediction_value",
                         top.alias("top_feature_attributions"))


# ---------------------------------------------------------------------------
# Tuning.


def trial_settings(trials: int = 5, seed: int = 7) -> list[tuple[float, float]]:
    """Seeded (l1, l2) pairs: l1 uniform in [0, 20], l2 from {0, 0.1, 1, 10}."""
    rng = random.Random(seed)
    return [(round(rng.uniform(*L1_RANGE), 6), rng.choice(L2_CANDIDATES)) for _ in range(trials)]


def tune(spark: SparkSession, data: DataFrame, trials: int = 5, parallel: int = 2,
         seed: int = 7) -> tuple[DataFrame, PipelineModel]:
    """Fit one model per setting on the train split, at most ``parallel`` at once.

    Returns one row per trial with the eval mean squared error and the best
    trial marked, plus the best model.  The split data is persisted once so
    concurrent fits do not re-read the source.
    """
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.filter(F.col("split") == "train")
        evaluation_rows = data.filter(F.col("split") == "eval")
        settings = trial_settings(trials, seed)

        def run(setting):
            l1, l2 = setting
            model = fit(train, l1, l2)
            mse = predict(model, evaluation_rows, "p").agg(F.avg((F.col(LABEL) - F.col("p")) ** 2)).first()[0]
            return model, float(mse)

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            results = list(pool.map(run, settings))
    finally:
        data.unpersist()
    best = min(range(len(results)), key=lambda i: (results[i][1], i))
    rows = [(i + 1, float(l1), float(l2), mse, i == best)
            for i, ((l1, l2), (_, mse)) in enumerate(zip(settings, results))]
    schema = T.StructType([
        T.StructField("trial_id", T.IntegerType()), T.StructField("l1_reg", T.DoubleType()),
        T.StructField("l2_reg", T.DoubleType()), T.StructField("eval_mean_squared_error", T.DoubleType()),
        T.StructField("is_optimal", T.BooleanType())])
    return spark.createDataFrame(rows, schema), results[best][0]


# ---------------------------------------------------------------------------
# Export and scoring.


def next_version(spark: SparkSession, folder: str) -> int:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 1
    versions = [int(m.group(1)) for s in fs.listStatus(path)
                if (m := re.fullmatch(r"v(\d+)", s.getPath().getName()))]
    return max(versions, default=0) + 1


def export_model(spark: SparkSession, model: PipelineModel, folder: str) -> tuple[str, PipelineModel]:
    """Save ``model`` as the next version under ``folder`` and load it back."""
    target = f"{folder.rstrip('/')}/v{next_version(spark, folder)}"
    model.write().save(target)
    return target, PipelineModel.load(target)


REQUEST_SCHEMA = ("instances array<struct<passenger_count: double, trip_distance: double, "
                  "PULocationID: string, DOLocationID: string, payment_type: string, "
                  "fare_amount: double, tolls_amount: double>>")


def parse_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(instances, malformed) from ``request_id``/``body`` JSON documents.

    A document must be a JSON object holding an ``instances`` array; other
    documents are returned in ``malformed`` with a reason.
    """
    parsed = requests.select("request_id", "body",
                             F.from_json("body", REQUEST_SCHEMA).alias("doc"),
                             F.try_parse_json("body").alias("_v"))
    ok = (F.col("_v").isNotNull() & F.schema_of_variant("_v").startswith("OBJECT")
          & F.col("doc.instances").isNotNull())
    malformed = parsed.filter(~ok).select(
        "request_id", "body",
        F.when(F.col("_v").isNull(), F.lit("not valid JSON")).otherwise(F.lit("no instances list"))
        .alias("reason"))
    instances = (parsed.filter(ok).select("request_id", F.posexplode("doc.instances").alias("instance_index", "i"))
                 .select("request_id", F.col("instance_index").cast("int"), "i.*"))
    return instances, malformed


def score_requests(model: PipelineModel, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predictions per (request_id, instance_index), and the malformed requests."""
    instances, malformed = parse_requests(requests)
    scored = predict(model, instances.withColumn(LABEL, F.lit(None).cast("double")))
    return scored.select("request_id", "instance_index", "predicted_tip_amount"), malformed


# ---------------------------------------------------------------------------
# Jobs over a source directory.


def _data(spark, source_dir) -> DataFrame:
    return with_split(training_input(tip_feature_table(read_trips(spark, source_dir, "yellow"))))


def run_tip_feature_table(spark, source_dir, database: str | None = None):
    """Publish the typed tip-model input as table ``yellow_tripdata_ml``."""
    return publish_table(spark, tip_feature_table(read_trips(spark, source_dir, "yellow")),
                         "yellow_tripdata_ml", database=database)


def run_tip_model_train(spark, source_dir, folder: str | None = None):
    """Train the tip model, put it into service for the other jobs, and report error and R2 on both splits."""
    return split_metrics(train_and_keep(spark, source_dir, folder), _data(spark, source_dir))


def run_tip_feature_info(spark, source_dir):
    """Summary statistics of each tip-model feature over the training input."""
    return feature_info(training_input(tip_feature_table(read_trips(spark, source_dir, "yellow"))))


def run_tip_model_evaluate(spark, source_dir, model_folder: str | None = None):
    """Regression metrics of the trained tip model over the training input."""
    model = trained_model(spark, source_dir, model_folder)
    data = training_input(tip_feature_table(read_trips(spark, source_dir, "yellow")))
    return evaluation(predict(model, data, "p"))


def run_tip_predict(spark, source_dir, model_folder: str | None = None):
    """Predicted tip for every training-input row."""
    model = trained_model(spark, source_dir, model_folder)
    return predict(model, training_input(tip_feature_table(read_trips(spark, source_dir, "yellow"))))


def run_tip_explain(spark, source_dir, model_folder: str | None = None):
    """Predictions with a baseline and the three largest feature attributions."""
    model = trained_model(spark, source_dir, model_folder)
    data = _data(spark, source_dir)
    train = data.filter(F.col("split") == "train").select(*INPUT_COLUMNS)
    return explain(model, data.select(*INPUT_COLUMNS), train)


def run_tip_model_tune(spark, source_dir):
    """Five penalty trials, two at a time; the best model is kept with its settings (see :func:`tuned_model`)."""
    source = table_path(source_dir, "yellow_trips")
    state, folder = source_state(spark, source), run_folder(spark, TUNED_MODEL)
    trials, best = tune(spark, _data(spark, source_dir))
    best.write().save(folder)
    settings = trials.where("is_optimal").select("l1_reg", "l2_reg", "eval_mean_squared_error").first().asDict()
    remember(spark, TUNED_MODEL, source, state, path=folder, **settings)
    return trials


def tuned_model(spark: SparkSession, source_dir: str) -> tuple[PipelineModel, dict]:
    """The best model of the last tuning on the present yellow files, and its penalties and error."""
    known = remembered(spark, TUNED_MODEL, table_path(source_dir, "yellow_trips"))
    if known is None:
        raise ValueError("no model has been tuned on these files")
    return PipelineModel.load(known["path"]), {k: v for k, v in known.items() if k not in ("path", "source_state")}


def run_tip_model_export(spark, source_dir, folder: str | None = None):
    """Export the trained model as a new version and compare its predictions after reloading."""
    model = trained_model(spark, source_dir)
    folder = folder or run_folder(spark, "tip-model-export")
    _, reloaded = export_model(spark, model, folder)
    data = training_input(tip_feature_table(read_trips(spark, source_dir, "yellow")))
    before = predict(model, data, "predicted_before")
    both = predict(reloaded, before, "predicted_after")
    return both.select("predicted_before", "predicted_after")
