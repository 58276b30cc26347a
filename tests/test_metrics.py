"""Metrics and order statistics against brute-force numpy / pandas versions on rows with many ties."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from drainwatch.functions.ranking import exact_quantiles, running_totals
from drainwatch.operators import metrics as M
from drainwatch.operators import models as ML


def _scored(spark, n=500, seed=3, levels=7):
    rng = np.random.default_rng(seed)
    p = rng.integers(0, levels, n) / (levels - 1)
    y = (rng.random(n) < 0.2 + 0.5 * p).astype(int)
    pdf = pd.DataFrame({"id": [f"id{i:04d}" for i in range(n)], "y": y, "p": p})
    return spark.createDataFrame(pdf).repartition(5), pdf


def _ap(pdf):
    total = pdf.y.sum()
    out, prev = 0.0, 0.0
    for t in sorted(pdf.p.unique(), reverse=True):
        sel = pdf[pdf.p >= t]
        prec, rec = sel.y.mean(), sel.y.sum() / total
        out += (rec - prev) * prec
        prev = rec
    return out


def _auc(pdf):
    pos, neg = pdf[pdf.y == 1].p.values, pdf[pdf.y == 0].p.values
    cmp = (pos[:, None] > neg[None, :]) + 0.5 * (pos[:, None] == neg[None, :])
    return cmp.mean()


def test_average_precision_and_auc(spark):
    df, pdf = _scored(spark)
    assert M.average_precision(df).first()["average_precision"] == pytest.approx(_ap(pdf))
    assert M.roc_auc(df).first()["roc_auc"] == pytest.approx(_auc(pdf))
    shuffled = df.orderBy("id", ascending=False).repartition(3)
    assert M.average_precision(shuffled).first()["average_precision"] == pytest.approx(_ap(pdf))


def test_metrics_without_positives_are_null(spark):
    df = spark.createDataFrame([("a", 0, 0.1), ("b", 0, 0.5)], "id string, y int, p double")
    assert M.average_precision(df).first()["average_precision"] is None
    assert M.roc_auc(df).first()["roc_auc"] is None


def test_precision_at_k_ties_by_id(spark):
    df, pdf = _scored(spark, n=120)
    got = {r["k"]: r["precision"] for r in M.precision_at_k(df).collect()}
    ranked = pdf.sort_values(["p", "id"], ascending=[False, True])
    assert got == {k: pytest.approx(ranked.y.head(k).mean()) for k in (10, 50, 100)}
    small, _ = _scored(spark, n=40)
    assert [r["k"] for r in M.precision_at_k(small).collect()] == [10]


def test_calibration_matches_quantile_bins_with_dropped_edges(spark):
    df, pdf = _scored(spark, n=400)
    got = sorted((r["decile"], r["predicted"], r["actual"], r["n"]) for r in M.calibration_by_decile(df).collect())
    bins = pd.qcut(pdf.p, q=10, duplicates="drop")
    want = pdf.groupby(bins, observed=True).agg(predicted=("p", "mean"), actual=("y", "mean"), n=("y", "size")).reset_index(drop=True)
    assert len(got) == len(want)
    for (d, pr, ac, n), (_, w) in zip(got, want.iterrows()):
        assert pr == pytest.approx(w.predicted) and ac == pytest.approx(w.actual) and n == w.n


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 300), "x": rng.integers(0, 20, 300).astype(float)})
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(spark.createDataFrame(pdf), ["g"], "x", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for (g, q), v in got.items():
        assert v == pytest.approx(np.quantile(pdf[pdf.g == g].x, q))


def test_running_totals_give_global_positions(spark):
    df = spark.range(0, 1000).selectExpr("id", "id % 7 AS k").repartition(9)
    out = running_totals(df, [F.col("id")], {"s": F.col("k")}, position="pos")
    rows = sorted(out.collect(), key=lambda r: r["id"])
    assert [r["pos"] for r in rows] == list(range(1, 1001))
    assert rows[-1]["s"] == sum(i % 7 for i in range(1000))


def test_temporal_split_laws(spark):
    from datetime import datetime, timedelta

    rows = [(f"t{i:03d}", None if i % 17 == 0 else datetime(2024, 1, 1) + timedelta(hours=i % 40)) for i in range(203)]
    df = spark.createDataFrame(rows, "token_address string, t0 timestamp_ntz")
    got = ML.temporal_split(df).toPandas()
    n = len(rows)
    counts = got.split.value_counts().to_dict()
    assert counts == {"train": int(0.6 * n), "calibration": int(0.2 * n), "test": n - int(0.6 * n) - int(0.2 * n)}
    key = got.assign(nul=got.t0.isna(), t=got.t0.fillna(pd.Timestamp("2100-01-01")))
    order = {"train": 0, "calibration": 1, "test": 2}
    key["s"] = key.split.map(order)
    ranked = key.sort_values(["nul", "t", "token_address"]).s.tolist()
    assert ranked == sorted(ranked)


def test_balanced_weights_law(spark):
    df = spark.createDataFrame([(f"t{i}", int(i % 4 == 0)) for i in range(40)], "token_address string, is_rug int")
    got = ML.balanced_weights(df).groupBy("is_rug").sum("weight").collect()
    assert {r["is_rug"]: r["sum(weight)"] for r in got} == {0: pytest.approx(20.0), 1: pytest.approx(20.0)}


def test_logistic_fit_is_the_regularised_optimum(spark):
    rng = np.random.default_rng(11)
    cols = ["a", "b", "c"]
    x = rng.normal(size=(300, 3))
    y = (rng.random(300) < 1 / (1 + np.exp(-(x @ np.array([1.0, -2.0, 0.0]) + 0.3)))).astype(int)
    pdf = pd.DataFrame(x, columns=cols).assign(is_rug=y, token_address=[f"t{i}" for i in range(300)], split="train")
    model = ML.fit_logistic(spark.createDataFrame(pdf), cols)
    b, a = model.coefficients.toArray(), model.intercept
    n, npos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * npos), n / (2 * (n - npos)))
    s = 1 / (1 + np.exp(-(x @ b + a)))
    grad_b = b + (w * (s - y)) @ x
    grad_a = (w * (s - y)).sum()
    assert np.abs(grad_b).max() < 1e-3 and abs(grad_a) < 1e-3


def test_risk_decile_bounds(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 0.05), ("c", 0.99), ("d", 1.0)], "id string, p double")
    got = {r["id"]: r["decile"] for r in M.risk_decile(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 10, "d": 10}
    bands = {r["id"]: r["band"] for r in M.risk_band(M.risk_decile(df)).collect()}
    assert bands["a"] == "low" and bands["d"] == "high"
