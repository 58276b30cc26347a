"""Temporal split, imputation, scaling, class weights, Spark ML models, calibration and attributions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainwatch.functions.exprs import attach_scalars
from drainwatch.functions.ranking import exact_quantiles, running_totals
from drainwatch.session import never_broadcast

# The 14 model inputs: eight numeric features and the six contract booleans as 0/1.
MODEL_COLUMNS = [
    "deployer_prior_token_deployments",
    "deployer_prior_rugs",
    "initial_liquidity_quote",
    "pool_creation_hour_utc",
    "pool_creation_dow",
    "lp_holder_concentration_t0",
    "log_total_supply",
    "concurrent_token_deployments_24h",
    "contract_verified",
    "contract_has_mintable_owner",
    "contract_has_pausable",
    "contract_has_blacklist",
    "contract_owner_renounced",
    "contract_proxy_pattern",
]

# Feature families, for ablation.
FEATURE_FAMILIES = {
    "deployer": ["deployer_prior_token_deployments", "deployer_prior_rugs"],
    "pool": ["initial_liquidity_quote", "pool_creation_hour_utc", "pool_creation_dow", "lp_holder_concentration_t0"],
    "supply": ["log_total_supply"],
    "concurrency": ["concurrent_token_deployments_24h"],
    "contract": [
        "contract_verified",
        "contract_has_mintable_owner",
        "contract_has_pausable",
        "contract_has_blacklist",
        "contract_owner_renounced",
        "contract_proxy_pattern",
    ],
}


def temporal_split(frame: DataFrame, ts: str = "t0", id_col: str = "token_address", fractions=(0.6, 0.2)) -> DataFrame:
    """Order by (ts ascending, nulls last; id) and cut the first floor(0.6 n) rows as train, the next
    floor(0.2 n) as calibration, the rest as test. Positions are exact global ranks from range-partitioned
    prefix counts."""
    ranked = running_totals(frame, [F.col(ts).asc_nulls_last(), F.col(id_col).asc()], {}, position="__pos")
    n = frame.agg(F.count("*").alias("__n"))
    out = attach_scalars(ranked, n)
    n_train = F.floor(F.col("__n") * F.lit(fractions[0]))
    n_cal = F.floor(F.col("__n") * F.lit(fractions[1]))
    split = F.when(F.col("__pos") <= n_train, "train").when(F.col("__pos") <= n_train + n_cal, "calibration").otherwise("test")
    return out.withColumn("split", split).drop("__pos", "__n")


def _long(frame: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))
    return frame.select(*keys, pairs.alias("__kv")).select(*keys, "__kv.feature", "__kv.value")


def _wide_scalars(long_stats: DataFrame, group: str | None, columns: Sequence[str], value: str, prefix: str) -> DataFrame:
    """Pivot per-feature statistics (few rows) to one column per feature."""
    g = long_stats.groupBy(group) if group else long_stats.groupBy()
    return g.pivot("feature", list(columns)).agg(F.first(value)).select(
        *([group] if group else []), *[F.col(c).alias(prefix + c) for c in columns]
    )


def missing_as_null(c: str):
    """A model input as double with NaN read as missing, like a null."""
    v = F.col(c).cast("double")
    return F.nanvl(v, F.lit(None).cast("double")).alias(c)


def median_impute(split_frame: DataFrame, columns: Sequence[str] = MODEL_COLUMNS, label: str = "is_rug") -> DataFrame:
    """Labelled rows with model columns as double, nulls filled with the exact median of the row's own split."""
    labelled = split_frame.where(F.col(label).isNotNull()).select(
        "token_address", "split", F.col(label).cast("int").alias(label), *[missing_as_null(c) for c in columns]
    )
    med = exact_quantiles(_long(labelled, ["split"], columns), ["split", "feature"], "value", [0.5])
    wide = _wide_scalars(med, "split", columns, "quantile", "__med_")
    out = labelled.join(F.broadcast(wide), "split", "left")
    return out.select(
        "token_address", "split", label, *[F.coalesce(F.col(c), F.col("__med_" + c)).alias(c) for c in columns]
    )


def fit_scaler(imputed: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """One row: mean and population standard deviation of each column over the train split."""
    train = imputed.where(F.col("split") == "train")
    return train.agg(
        *[F.avg(c).alias("__mean_" + c) for c in columns], *[F.stddev_pop(c).alias("__std_" + c) for c in columns]
    )


def standardize(imputed: DataFrame, scaler: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Wide frame of z values: (x - mean) / std, or x - mean when std is 0; null stays null."""
    out = attach_scalars(imputed, scaler)
    z = [
        F.when(F.col("__std_" + c) == 0, F.col(c) - F.col("__mean_" + c))
        .otherwise((F.col(c) - F.col("__mean_" + c)) / F.col("__std_" + c))
        .alias(c)
        for c in columns
    ]
    return out.select("token_address", "split", "is_rug", *z)


def standardized_long(imputed: DataFrame, zframe: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """(value, z) of each token and column. Rows meet by token before they are taken apart, so few are moved."""
    z = zframe.select("token_address", *[F.col(c).cast("double").alias("__z_" + c) for c in columns])
    both = never_broadcast(imputed).join(z, "token_address")
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), F.col("__z_" + c).alias("z")) for c in columns]
    return both.select("token_address", "split", F.explode(F.array(*cells)).alias("__cell")).select("token_address", "split", "__cell.*")


def balanced_weights(rows: DataFrame, label: str = "is_rug") -> DataFrame:
    """weight = n / (2 n_class), so each class carries n/2."""
    per_class = rows.groupBy(label).agg(F.count("*").alias("__nc"))
    n = rows.agg(F.count("*").alias("__n"))
    w = attach_scalars(per_class, n).select(label, (F.col("__n") / (2 * F.col("__nc"))).alias("weight"))
    return rows.join(F.broadcast(w), label)


def assemble(frame: DataFrame, columns: Sequence[str], out: str = "features", fill_zero: bool = True) -> DataFrame:
    src = frame.select("*", *[F.coalesce(F.col(c), F.lit(0.0)).alias("__a_" + c) for c in columns]) if fill_zero else frame
    names = ["__a_" + c for c in columns] if fill_zero else list(columns)
    return VectorAssembler(inputCols=names, outputCol=out, handleInvalid="error").transform(src)


# Training rows per partition of a model fit: every solver iteration is one Spark job over these partitions,
# so small inputs get one partition and large ones spread evenly.
ROWS_PER_FIT_PARTITION = 250_000


def fit_logistic(
    train_z: DataFrame, columns: Sequence[str] = MODEL_COLUMNS, c: float = 1.0, max_iter: int = 2000, tol: float = 1e-10
) -> LogisticRegressionModel:
    """min 0.5|b|^2 + C sum w_i logloss_i (intercept free). Spark minimises (1/sum w) sum w_i l_i + reg/2 |b|^2,
    which has the same minimiser for reg = 1 / (C sum w).

    The solver reads its input once per iteration, so the input is cut to (features, label, weight), sized into
    partitions by row count and cached for the fit.
    """
    weighted = balanced_weights(train_z)
    data = assemble(weighted, columns).select("features", F.col("is_rug").cast("double").alias("__y"), "weight")
    stats = data.agg(F.sum("weight"), F.count("*")).first()
    total_w, rows = stats[0], stats[1]
    parts = max(1, -(-int(rows) // ROWS_PER_FIT_PARTITION))
    compact = data.repartition(parts).cache()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="__y",
        weightCol="weight",
        regParam=1.0 / (c * float(total_w)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    try:
        return lr.fit(compact)
    finally:
        compact.unpersist()


def logistic_coefficients(spark: SparkSession, model: LogisticRegressionModel, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    rows = [(c, float(v)) for c, v in zip(columns, model.coefficients.toArray())] + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_boosted_trees(
    train_and_valid: DataFrame,
    columns: Sequence[str] = MODEL_COLUMNS,
    rounds: int = 500,
    step: float = 0.05,
    depth: int = 6,
    min_rows: int = 20,
    seed: int = 42,
    patience: int = 30,
    first_rounds: int = 64,
) -> GBTClassificationModel:
    """Gradient-boosted trees with class-balanced weights, as many as do the calibration split best.

    Rounds are doubled from ``first_rounds`` up to ``rounds`` until ``patience`` rounds pass without a smaller loss on the
    calibration split; the trees up to the best round are kept. Spark grows trees depth-wise (depth 6 is at most 64
    leaves)."""
    train = train_and_valid.where(F.col("split") == "train")
    per_class = balanced_weights(train).select("is_rug", "weight").distinct()
    data = train_and_valid.join(F.broadcast(per_class), "is_rug", "left").withColumn(
        "weight", F.coalesce(F.col("weight"), F.lit(1.0))
    )
    data = assemble(data, columns, fill_zero=False).withColumn("__y", F.col("is_rug").cast("double")).cache()
    grown, valid = data.where(F.col("split") == "train"), data.where(F.col("split") == "calibration")
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="__y",
        weightCol="weight",
        stepSize=step,
        maxDepth=depth,
        minInstancesPerNode=min_rows,
        seed=seed,
    )
    tried = min(first_rounds, rounds)
    while True:
        model = gbt.copy({gbt.maxIter: tried}).fit(grown)
        losses = model.evaluateEachIteration(valid) if valid.head(1) else []
        best = 1 + min(range(len(losses)), key=losses.__getitem__) if losses else tried
        if tried == rounds or tried - best >= patience:
            break
        tried = min(2 * tried, rounds)
    if best < tried:
        model = gbt.copy({gbt.maxIter: best}).fit(grown)  # the same seed grows the same trees
    data.unpersist()
    return model


def positive_probability(model, frame: DataFrame, columns: Sequence[str], fill_zero: bool) -> DataFrame:
    scored = model.transform(assemble(frame, columns, fill_zero=fill_zero))
    return scored.withColumn("base_score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def fit_isotonic(calibration_scored: DataFrame, score: str = "base_score", label: str = "is_rug") -> IsotonicRegressionModel:
    """Non-decreasing step function of the base score fitted on the calibration split only."""
    data = calibration_scored.select(F.col(score).alias("__s"), F.col(label).cast("double").alias("__y"))
    return IsotonicRegression(featuresCol="__s", labelCol="__y", predictionCol="__cal", isotonic=True).fit(data)


def apply_isotonic(model: IsotonicRegressionModel, frame: DataFrame, score: str = "base_score", out: str = "p") -> DataFrame:
    """Clamp outside the fitted range, interpolate linearly between fitted scores."""
    return model.transform(frame.withColumn("__s", F.col(score))).withColumnRenamed("__cal", out).drop("__s")


def linear_contributions_long(zframe: DataFrame, coefficients: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """coefficient x z per (token, feature), null z as 0."""
    z = _long(zframe, ["token_address", "split"], columns)
    coef = F.broadcast(coefficients.where(F.col("feature") != "(intercept)"))
    return z.join(coef, "feature").select(
        "token_address", "split", "feature", (F.col("coefficient") * F.coalesce(F.col("value"), F.lit(0.0))).alias("contribution")
    )


def tree_contributions_long(
    frame: DataFrame, model: GBTClassificationModel, model_path: str, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """What each feature adds to the raw score of boosted trees, per (token, feature). ``model`` is saved at ``model_path``.

    On a token's way down a tree, every split changes the predicted value; the change is credited to the feature that was
    split on. The sum over a token's features is its raw score less what the trees predict before any split. The nodes
    (at most 2^depth for each tree and side) go to every task.
    """
    split = F.col("nodeData.split")
    nodes = frame.sparkSession.read.parquet(model_path + "/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        split["featureIndex"].alias("feature"), F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
    )
    by_tree = nodes.toPandas().sort_values(["treeID", "id"]).groupby("treeID")
    parts = ("prediction", "leftChild", "rightChild", "feature", "threshold")
    trees = [(weight, *(tree[part].to_numpy() for part in parts)) for weight, (_, tree) in zip(model.treeWeights, by_tree, strict=True)]
    names = list(columns)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in names], 1)
            added = np.zeros(x.shape)
            for weight, value, left, right, feature, threshold in trees:
                row, node = np.arange(len(x)), np.zeros(len(x), int)
                while True:
                    inner = left[node] >= 0
                    row, node = row[inner], node[inner]
                    if not len(row):
                        break
                    used = feature[node]
                    below = np.where(x[row, used] <= threshold[node], left[node], right[node])
                    added[row, used] += weight * (value[below] - value[node])
                    node = below
            token = np.repeat(np.arange(len(x)), len(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("token_address").take(pa.array(token)), batch.column("split").take(pa.array(token)),
                 pa.array(names * len(x), pa.string()), pa.array(added.ravel())],
                ["token_address", "split", "feature", "contribution"],
            )

    inputs = frame.select("token_address", "split", *[F.col(c).cast("double").alias(c) for c in names])
    return inputs.mapInArrow(explain, "token_address string, split string, feature string, contribution double")


def top_contributions(contrib: DataFrame, top: int = 5) -> DataFrame:
    """Per token the ``top`` largest |contribution|, rank 1.. by |contribution| desc then feature name.
    Each token has at most 14 rows, so the per-token window is bounded."""
    from pyspark.sql import Window

    w = Window.partitionBy("token_address").orderBy(F.abs("contribution").desc(), F.col("feature"))
    return (
        contrib.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("token_address", "rank", "feature", "contribution")
    )


@dataclass
class SavedModel:
    kind: str
    columns: list
    path: str


def save_model_bundle(spark: SparkSession, root: str, kind: str, model, calibrator, scaler: DataFrame, medians: DataFrame, columns):
    """Persist one fitted model with its calibrator, scaler, train medians and column list (overwrites)."""
    base = f"{root}/{kind}"
    model.write().overwrite().save(base + "/model")
    calibrator.write().overwrite().save(base + "/calibrator")
    scaler.write.mode("overwrite").parquet(base + "/scaler")
    medians.write.mode("overwrite").parquet(base + "/medians")
    spark.createDataFrame([(kind, json.dumps(list(columns)))], "kind string, columns string").write.mode("overwrite").json(base + "/meta")


def load_model_bundle(spark: SparkSession, root: str, prefer=("trees", "logistic")):
    """Load the first saved model in ``prefer`` order; returns (kind, model, calibrator, scaler, medians, columns)."""
    for kind in prefer:
        base = f"{root}/{kind}"
        try:
            meta = spark.read.json(base + "/meta").first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        model_cls = GBTClassificationModel if kind == "trees" else LogisticRegressionModel
        return (
            kind,
            model_cls.load(base + "/model"),
            IsotonicRegressionModel.load(base + "/calibrator"),
            spark.read.parquet(base + "/scaler"),
            spark.read.parquet(base + "/medians"),
            json.loads(meta["columns"]),
        )
    raise FileNotFoundError(f"no saved model under {root}")
