"""How well the logistic model ranks later launches, for any training part and any set of columns."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainwatch.operators import metrics as M
from drainwatch.operators import models as ML

#: Independent model fits submitted to Spark at the same time; each fit alone leaves most cores idle.
CONCURRENT_FITS = 4
FUNDING_CATEGORIES = ["exchange", "mixer", "contract", "direct", "unknown"]


def ranking_quality(parts: DataFrame, columns: Sequence[str] = ML.MODEL_COLUMNS) -> dict:
    """Fit the logistic model on the rows whose split is train and rank those whose split is test.

    Returns n_train, n_test, n_pos, average_precision and roc_auc; the last two are None where either part lacks a class.
    Missing values become their part's median; a column without any value in a part counts as its training mean.
    """
    filled = ML.median_impute(parts.where(F.col("split").isin("train", "test")), columns).checkpoint()
    counts = {(r["split"], r["is_rug"]): r["count"] for r in filled.groupBy("split", "is_rug").count().collect()}
    sizes = {split: sum(n for (s, _), n in counts.items() if s == split) for split in ("train", "test")}
    found = {"n_train": sizes["train"], "n_test": sizes["test"], "n_pos": counts.get(("test", 1), 0), "average_precision": None, "roc_auc": None}
    if len(counts) == 4:
        z = ML.standardize(filled, ML.fit_scaler(filled, columns), columns)
        model = ML.fit_logistic(z.where("split = 'train'"), columns)
        scored = ML.positive_probability(model, z.where("split = 'test'"), columns, fill_zero=True)
        scored = scored.select(F.col("is_rug").alias("y"), F.col("base_score").alias("p")).checkpoint()
        found["average_precision"] = M.average_precision(scored).first()["average_precision"]
        found["roc_auc"] = M.roc_auc(scored).first()["roc_auc"]
    return found


def walk_forward(frame: DataFrame, columns: Sequence[str] = ML.MODEL_COLUMNS) -> DataFrame:
    """For every month of launches but the first: the model of all earlier months, tested on that month.

    ``frame`` has token_address, t0, is_rug and the columns. Rows without a launch time or label take no part.
    """
    rows = frame.where("t0 is not null and is_rug is not null")
    rows = rows.select("token_address", "is_rug", F.date_format("t0", "yyyy-MM").alias("month"), *columns).checkpoint()
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())

    def tested(month: str) -> tuple:
        split = F.when(F.col("month") == month, "test").otherwise("train")
        q = ranking_quality(rows.where(F.col("month") <= month).withColumn("split", split), columns)
        return month, q["n_train"], q["n_test"], q["n_pos"], q["n_pos"] / q["n_test"], q["average_precision"], q["roc_auc"]

    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        found = list(pool.map(tested, months[1:]))
    out = "test_month string, n_train bigint, n_test bigint, n_pos bigint, base_rate double, average_precision double, roc_auc double"
    return frame.sparkSession.createDataFrame(found, out)


def with_value_columns(frame: DataFrame, column: str, values: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``frame`` with a column of 0 and 1 for each of the values, and their names; other values and nulls are 0 in all."""
    names = [f"{column}_is_{v}" for v in values]
    marks = [F.coalesce((F.col(column) == v).cast("double"), F.lit(0.0)).alias(n) for v, n in zip(values, names, strict=True)]
    return frame.select("*", *marks), names


def compare_columns(parts: DataFrame, sets: dict[str, Sequence[str]]) -> DataFrame:
    """One row for each named set of columns: how well a model of these columns ranks the test part."""

    def tested(item: tuple[str, Sequence[str]]) -> tuple:
        name, columns = item
        q = ranking_quality(parts, columns)
        return name, len(columns), q["n_test"], q["n_pos"], q["average_precision"], q["roc_auc"]

    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        found = list(pool.map(tested, sets.items()))
    out = "feature_set string, n_features int, n_test bigint, n_pos bigint, average_precision double, roc_auc double"
    return parts.sparkSession.createDataFrame(found, out)
