"""Jobs of the temporal split, the models, their calibration, evaluation, scoring and attributions."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainwatch.functions.ranking import exact_quantiles
from drainwatch.operators import metrics as M
from drainwatch.operators import models as ML
from drainwatch.plans.features_job import features_table, training_frame
from drainwatch.plans.labels_job import _folder_tag, labels_table
from drainwatch.session import output_path
from drainwatch.sources.tables import Tables

# Independent model fits submitted to Spark at the same time (each fit alone leaves most cores idle).
CONCURRENT_FITS = 4

# Solver settings of the bootstrap refits (Spark's own defaults). A resample can hold a near-constant column,
# which is collinear with the free intercept; the tight setting of the main fit then crawls for thousands of
# iterations, while the top-five ranking the refits report is already fixed at this tolerance.
BOOTSTRAP_MAX_ITER = 100
BOOTSTRAP_TOL = 1e-6

FLAG_COLUMNS = ["has_mintable_owner", "has_pausable", "has_blacklist", "has_proxy_pattern", "owner_renounced"]


def flag_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A transparent score for metric checks: per labelled token, y = is_rug and p = share of the five
    scanner flags that are true (unknown and unscanned count false)."""
    lab = labels_table(spark, data_dir).select(F.col("token_address").alias("id"), F.col("is_rug").cast("int").alias("y"))
    flags = Tables(spark, data_dir).contract_flags.select(
        F.col("token_address").alias("id"),
        sum(F.coalesce(F.col(c), F.lit(False)).cast("int") for c in FLAG_COLUMNS).alias("__k"),
    )
    return lab.join(flags, "id", "left").select("id", "y", (F.coalesce(F.col("__k"), F.lit(0)) / 5.0).alias("p"))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of the flag score against the labels."""
    return M.average_precision(flag_scored_rows(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the flag score, ties counted half."""
    return M.roc_auc(flag_scored_rows(spark, data_dir))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the flag score as a probability."""
    return M.brier_score(flag_scored_rows(spark, data_dir))


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision among the 10, 50 and 100 best flag scores."""
    return M.precision_at_k(flag_scored_rows(spark, data_dir))


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flag score vs observed rate per quantile bin."""
    return M.calibration_by_decile(flag_scored_rows(spark, data_dir))


def risk_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk decile 1..10 of every flag-scored token."""
    return M.risk_decile(flag_scored_rows(spark, data_dir)).select("id", "p", "decile")


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text risk band (low / medium / high) of every flag-scored token."""
    return M.risk_band(M.risk_decile(flag_scored_rows(spark, data_dir))).select("id", "decile", "band")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / calibration / test parts of the launch frame by launch time."""
    return ML.temporal_split(training_frame(spark, data_dir)).select("token_address", "t0", "split")


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.temporal_split(training_frame(spark, data_dir))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled model rows with nulls filled by their split's median."""
    return ML.median_impute(split_frame(spark, data_dir))


def _prepared(spark: SparkSession, data_dir: str):
    imputed = ML.median_impute(split_frame(spark, data_dir))
    # a new folder per preparation, so frames built from an earlier preparation keep their files
    path = output_path(spark, f"model-inputs-{_folder_tag(data_dir)}-{uuid.uuid4().hex[:12]}")
    imputed.write.mode("overwrite").parquet(path)
    imputed = spark.read.parquet(path)
    scaler = ML.fit_scaler(imputed)
    z = ML.standardize(imputed, scaler)
    return imputed, scaler, z


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed value and train-fitted z of every (token, model column)."""
    imputed, _, z = _prepared(spark, data_dir)
    return ML.standardized_long(imputed, z)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weights of the train rows."""
    imputed = ML.median_impute(split_frame(spark, data_dir))
    return ML.balanced_weights(imputed.where(F.col("split") == "train")).select("token_address", "is_rug", "weight")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2-regularised, class-weighted logistic model."""
    _, _, z = _prepared(spark, data_dir)
    model = ML.fit_logistic(z.where(F.col("split") == "train"))
    return ML.logistic_coefficients(spark, model)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted with early stopping; returns their feature importances and size."""
    imputed, _, _ = _prepared(spark, data_dir)
    model = ML.fit_boosted_trees(imputed.where(F.col("split").isin("train", "calibration")))
    imp = model.featureImportances.toArray()
    rows = [(c, float(v), int(model.getNumTrees)) for c, v in zip(ML.MODEL_COLUMNS, imp)]
    return spark.createDataFrame(rows, "feature string, importance double, n_trees int")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic map of the flag score fitted on the calibration split: one row per distinct fitted score."""
    scored = flag_scored_rows(spark, data_dir)
    split = temporal_split(spark, data_dir).select(F.col("token_address").alias("id"), "split")
    cal = scored.join(split, "id").where(F.col("split") == "calibration").withColumnRenamed("p", "base_score").withColumnRenamed(
        "y", "is_rug"
    )
    model = ML.fit_isotonic(cal)
    distinct = cal.select("base_score").distinct()
    return ML.apply_isotonic(model, distinct).select(F.col("base_score").alias("score"), F.col("p").alias("calibrated"))


def test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positives of the labelled test split."""
    test = split_frame(spark, data_dir).where((F.col("split") == "test") & F.col("is_rug").isNotNull())
    return test.agg(
        F.count("*").cast("bigint").alias("n_test"), F.coalesce(F.sum("is_rug"), F.lit(0)).cast("bigint").alias("n_pos")
    )


def _evaluate(kind: str, test_scored: DataFrame) -> DataFrame:
    s = test_scored.select(F.col("token_address").alias("id"), F.col("is_rug").alias("y"), "p")
    ap = M.average_precision(s)
    auc = M.roc_auc(s)
    br = M.brier_score(s)
    pk = M.precision_at_k(s)
    parts = [
        ap.select(F.lit("auc_pr").alias("metric"), F.col("average_precision").alias("value")),
        auc.select(F.lit("auc_roc").alias("metric"), F.col("roc_auc").alias("value")),
        br.select(F.lit("brier").alias("metric"), F.col("brier").alias("value")),
        ap.select(F.lit("n_test").alias("metric"), F.col("n").cast("double").alias("value")),
        ap.select(F.lit("n_pos").alias("metric"), F.col("n_pos").cast("double").alias("value")),
        pk.select(F.concat(F.lit("precision_at_"), F.col("k").cast("string")).alias("metric"), F.col("precision").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(kind).alias("kind"), "metric", "value")


def model_root(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "models-" + _folder_tag(data_dir))


def train_models(spark: SparkSession, data_dir: str, columns=None, save: bool = True, kinds=("logistic", "trees"), prepared=None):
    """Fit, calibrate and evaluate the models; save them (overwriting) and return the metrics frame."""
    columns = list(columns or ML.MODEL_COLUMNS)
    imputed, scaler, z = prepared or _prepared(spark, data_dir)
    train_medians = exact_quantiles(
        ML._long(imputed.where(F.col("split") == "train"), ["split"], columns), ["feature"], "value", [0.5]
    ).select("feature", F.col("quantile").alias("median"))
    results = []
    if "logistic" in kinds:
        lr = ML.fit_logistic(z.where(F.col("split") == "train"), columns)
        scored = ML.positive_probability(lr, z, columns, fill_zero=True)
        iso = ML.fit_isotonic(scored.where(F.col("split") == "calibration"))
        test = ML.apply_isotonic(iso, scored.where(F.col("split") == "test"))
        results.append(_evaluate("logistic", test))
        if save:
            ML.save_model_bundle(spark, model_root(spark, data_dir), "logistic", lr, iso, scaler, train_medians, columns)
    if "trees" in kinds:
        gbt = ML.fit_boosted_trees(imputed.where(F.col("split").isin("train", "calibration")), columns)
        scored = ML.positive_probability(gbt, imputed, columns, fill_zero=False)
        iso = ML.fit_isotonic(scored.where(F.col("split") == "calibration"))
        test = ML.apply_isotonic(iso, scored.where(F.col("split") == "test"))
        results.append(_evaluate("trees", test))
        if save:
            ML.save_model_bundle(spark, model_root(spark, data_dir), "trees", gbt, iso, scaler, train_medians, columns)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic and boosted trees, calibrate both, save them, and report test metrics per model."""
    metrics = train_models(spark, data_dir)
    path = output_path(spark, "metrics-" + _folder_tag(data_dir))
    metrics.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest logistic contributions (coefficient x z) per token."""
    _, _, z = _prepared(spark, data_dir)
    coef = ML.logistic_coefficients(spark, ML.fit_logistic(z.where(F.col("split") == "train")))
    return ML.top_contributions(ML.linear_contributions_long(z, coef))


def mean_abs_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model columns ranked by mean |coefficient x z| over the test split."""
    from pyspark.sql import Window

    _, _, z = _prepared(spark, data_dir)
    coef = ML.logistic_coefficients(spark, ML.fit_logistic(z.where(F.col("split") == "train")))
    contrib = ML.linear_contributions_long(z.where(F.col("split") == "test"), coef)
    agg = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    # 14 rows: one per model column
    return agg.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_abs").desc(), F.col("feature"))).cast("int"))


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest contributions to the boosted trees' raw score per token, read off its way through the trees."""
    imputed, _, _ = _prepared(spark, data_dir)
    gbt = ML.fit_boosted_trees(imputed.where(F.col("split").isin("train", "calibration")))
    path = output_path(spark, f"trees-{_folder_tag(data_dir)}-{uuid.uuid4().hex[:12]}")
    gbt.save(path)
    return ML.top_contributions(ML.tree_contributions_long(imputed, gbt, path))


def score_requested(spark: SparkSession, data_dir: str, requested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score requested addresses (column ``address``) with the saved model, trees preferred.

    Returns (scores, unmatched): unmatched lists requested addresses without a features row.
    """
    root = model_root(spark, data_dir)
    try:
        bundle = ML.load_model_bundle(spark, root)
    except FileNotFoundError:
        train_models(spark, data_dir)
        bundle = ML.load_model_bundle(spark, root)
    kind, model, calibrator, scaler, medians, columns = bundle
    req = requested.select(F.lower(F.trim(F.col("address"))).alias("token_address")).distinct()
    feats = training_frame(spark, data_dir)
    matched = feats.join(req, "token_address", "left_semi")
    unmatched = req.join(feats.select("token_address"), "token_address", "left_anti")
    wide_med = medians.groupBy().pivot("feature", columns).agg(F.first("median"))
    from drainwatch.functions.exprs import attach_scalars

    filled = attach_scalars(matched.select("token_address", *[ML.missing_as_null(c) for c in columns]), wide_med.select(*[F.col(c).alias("__m_" + c) for c in columns]))
    filled = filled.select("token_address", *[F.coalesce(F.col(c), F.col("__m_" + c)).alias(c) for c in columns])
    filled = filled.withColumn("split", F.lit("score")).withColumn("is_rug", F.lit(None).cast("int"))
    z = ML.standardize(filled, scaler, columns)
    if kind == "trees":
        base = ML.positive_probability(model, filled, columns, fill_zero=False)
        contrib = ML.tree_contributions_long(filled, model, f"{root}/{kind}/model", columns)
    else:
        base = ML.positive_probability(model, z, columns, fill_zero=True)
        coef = ML.logistic_coefficients(spark, model, columns)
        contrib = ML.linear_contributions_long(z, coef, columns)
    scored = ML.apply_isotonic(calibrator, base.select("token_address", "base_score"))
    top = ML.top_contributions(contrib).groupBy("token_address").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "feature", "contribution"))),
            lambda s: F.struct(s["feature"].alias("feature"), s["contribution"].alias("contribution")),
        ).alias("top_features")
    )
    out = M.risk_decile(scored.withColumnRenamed("p", "risk_score"), p="risk_score").join(top, "token_address", "left")
    return out.select("token_address", "risk_score", "decile", "top_features"), unmatched


def score_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every launched token with the saved model; unmatched requests are written apart."""
    requested = features_table(spark, data_dir).select(F.col("token_address").alias("address"))
    scores, unmatched = score_requested(spark, data_dir, requested)
    unmatched.write.mode("overwrite").parquet(output_path(spark, "unmatched-requests-" + _folder_tag(data_dir)))
    return scores


def bootstrap_feature_stability(spark: SparkSession, data_dir: str, replicates: int = 10, seed: int = 7) -> DataFrame:
    """Share of bootstrap refits (Poisson(1) row weights) in which each model column is among the five
    largest |coefficients| of the logistic model."""
    _, _, z = _prepared(spark, data_dir)
    train = z.where(F.col("split") == "train")

    def top5(b: int) -> list[tuple[int, str, int]]:
        # Poisson(1) weights from a seeded hash of (token, replicate): independent of partitioning.
        u = (F.abs(F.xxhash64("token_address", F.lit(seed), F.lit(b))) % 1_000_000 + 0.5) / 1_000_000
        w = _poisson1(u)
        sample = train.withColumn("__bw", w).where(F.col("__bw") > 0)
        expanded = sample.withColumn("__rep", F.explode(F.sequence(F.lit(1), F.col("__bw").cast("int")))).drop("__rep", "__bw")
        model = ML.fit_logistic(expanded, max_iter=BOOTSTRAP_MAX_ITER, tol=BOOTSTRAP_TOL)
        coefs = sorted(zip(ML.MODEL_COLUMNS, model.coefficients.toArray()), key=lambda kv: (-abs(kv[1]), kv[0]))[:5]
        return [(b, name, rank + 1) for rank, (name, _) in enumerate(coefs)]

    # The refits are independent and each is a series of small Spark jobs, so they are submitted together.
    with ThreadPoolExecutor(max_workers=min(replicates, CONCURRENT_FITS)) as pool:
        rows = [row for part in pool.map(top5, range(replicates)) for row in part]
    picks = spark.createDataFrame(rows, "replicate int, feature string, rank int")
    return picks.groupBy("feature").agg(
        (F.count("*") / F.lit(replicates)).alias("top5_share"), F.avg("rank").alias("mean_rank")
    ).orderBy(F.col("top5_share").desc(), "feature")


def _poisson1(u):
    """Inverse CDF of Poisson(1) for a uniform u in (0, 1). u has a resolution of 1e-6 and P(X > 12) is
    below 1e-9, so stopping the table at 12 changes no draw."""
    import math

    cdf = 0.0
    expr = F.lit(12)
    bounds = []
    for k in range(12):
        cdf += math.exp(-1.0) / math.factorial(k)
        bounds.append((k, cdf))
    for k, c in reversed(bounds):
        expr = F.when(u <= F.lit(c), F.lit(k)).otherwise(expr)
    return expr


def ablation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic test metrics after retraining without each feature family (and with all of them)."""
    prepared = _prepared(spark, data_dir)
    variants = [("none", list(ML.MODEL_COLUMNS))] + [
        (family, [c for c in ML.MODEL_COLUMNS if c not in cols]) for family, cols in ML.FEATURE_FAMILIES.items()
    ]

    def retrain(variant: tuple[str, list[str]]) -> DataFrame:
        family, keep = variant
        return train_models(spark, data_dir, columns=keep, save=False, kinds=("logistic",), prepared=prepared).withColumn(
            "family_removed", F.lit(family)
        )

    # One independent retrain per feature family, submitted together.
    with ThreadPoolExecutor(max_workers=min(len(variants), CONCURRENT_FITS)) as pool:
        frames = list(pool.map(retrain, variants))
    out = frames[0]
    for m in frames[1:]:
        out = out.unionByName(m)
    return out.select("family_removed", "metric", "value")
