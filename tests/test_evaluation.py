"""Month-by-month evaluation and comparison of columns, against plain Python on rows made up for the tests."""

import math

import numpy as np
import pytest

from drainwatch.operators import evaluation as E

COLUMNS = ["a", "b", "never"]
SCHEMA = "token_address string, t0 timestamp, is_rug int, a double, b double, never double"


def launches():
    from datetime import datetime

    draw = np.random.default_rng(5)
    rows = []
    for month, n in ((1, 40), (2, 30), (4, 25)):
        for i in range(n):
            a, b = draw.normal(), draw.normal() * 100
            drained = int(a + b / 200 + draw.normal() > 0.3)
            rows.append((f"{month}-{i}", datetime(2024, month, 1 + i % 28), drained, None if i % 7 == 0 else float(a), float("nan") if i % 11 == 0 else float(b), None))
    rows.append(("late", datetime(2024, 5, 1), 1, 0.5, 1.0, 3.0))
    return [*rows, ("no time", None, 1, 9.0, 9.0, 1.0), ("no label", datetime(2024, 2, 1), None, 9.0, 9.0, 1.0)]


def expected(train, test):
    """Average precision and ROC AUC of a weighted logistic model with an L2 penalty, fitted by Newton steps."""

    def filled(rows):
        x = np.array([[math.nan if v is None else v for v in r[3:5]] for r in rows])
        return np.where(np.isnan(x), np.nanmedian(x, axis=0), x)

    x, x_test, y = filled(train), filled(test), np.array([r[2] for r in train])
    mean, spread = x.mean(axis=0), x.std(axis=0)
    x, x_test = (np.c_[(v - mean) / spread, np.ones(len(v))] for v in (x, x_test))
    weight = len(y) / (2 * np.bincount(y)[y])
    penalty, beta = np.diag([1.0, 1.0, 0.0]), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + penalty, x.T @ (weight * (p - y)) + penalty @ beta)
    scored = sorted(zip(x_test @ beta, (r[2] for r in test), strict=True), reverse=True)
    hits = [sum(y for _, y in scored[: k + 1]) / (k + 1) for k, (_, y) in enumerate(scored) if y]
    pairs = [p > q for p, y in scored if y for q, z in scored if not z]
    return sum(hits) / len(hits), sum(pairs) / len(pairs)


def test_walk_forward_matches_plain_python_and_ignores_later_months(spark):
    rows = launches()
    found = {r.test_month: r for r in E.walk_forward(spark.createDataFrame(rows, SCHEMA), COLUMNS).collect()}
    used = [r for r in rows if r[1] and r[2] is not None]
    assert list(found) == ["2024-02", "2024-04", "2024-05"]
    for month in (2, 4):
        train, test = [r for r in used if r[1].month < month], [r for r in used if r[1].month == month]
        row, positive = found[f"2024-{month:02}"], sum(r[2] for r in test)
        assert (row.n_train, row.n_test, row.n_pos, row.base_rate) == (len(train), len(test), positive, positive / len(test))
        assert (row.average_precision, row.roc_auc) == pytest.approx(expected(train, test), abs=1e-6)
    assert found["2024-05"].n_test == 1 and found["2024-05"].average_precision is None
    early = E.walk_forward(spark.createDataFrame([r for r in rows if r[1] and r[1].month < 4], SCHEMA), COLUMNS).collect()
    assert early == [found["2024-02"]]


def test_column_sets_are_compared_on_the_same_rows(spark):
    used = [r for r in launches() if r[1] and r[2] is not None and r[1].month < 5]
    frame = spark.createDataFrame(used, SCHEMA).selectExpr("*", "if(month(t0) = 4, 'test', 'train') as split", "if(a > 0, 'up', null) as side")
    frame, sides = E.with_value_columns(frame, "side", ["up", "down"])
    rows = {r.feature_set: r for r in E.compare_columns(frame, {"few": ["a", "b"], "all": [*COLUMNS, *sides]}).collect()}
    assert {k: (r.n_features, r.n_test) for k, r in rows.items()} == {"few": (2, 25), "all": (5, 25)}
    assert (rows["few"].average_precision, rows["few"].roc_auc) == pytest.approx(expected(used[:70], used[70:]), abs=1e-6)
    assert frame.where("side is null and (side_is_up <> 0 or side_is_down <> 0)").isEmpty()
