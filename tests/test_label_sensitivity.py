"""The threshold sweep agrees with the drain rule run on its own at each grid point, and the deployer
profile agrees with the labels it summarises."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from drainwatch.operators import labels as L
from drainwatch.params import DEFAULT_PARAMS
from drainwatch.plans import labels_job
from drainwatch.plans.chain import LaunchChain
from tests.conftest import data_root

# A few points, corners and the default, each checked against a full run of the rule with those thresholds.
CHECKED_POINTS = [(0.5, 0.5, 7), (0.8, 0.9, 30), (0.9, 0.75, 90)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sweep_matches_rule_run_per_point(spark, folder):
    path = os.path.join(data_root(), folder)
    sweep = {
        (r.removal_share, r.price_drop, r.readd_window_days): r
        for r in labels_job.label_threshold_sweep(spark, path).collect()
    }
    assert len(sweep) == len(L.SWEEP_REMOVAL_SHARES) * len(L.SWEEP_PRICE_DROPS) * len(L.SWEEP_READD_DAYS)
    for share, drop, days in CHECKED_POINTS:
        params = replace(DEFAULT_PARAMS, removal_share=share, price_drop=drop, readd_window_days=days)
        chain = LaunchChain(spark, path, params=params)
        expected = chain.labels.agg(F.count("*"), F.sum(F.col("is_rug").cast("int"))).first()
        row = sweep[(share, drop, days)]
        assert row.n_tokens == expected[0]
        assert row.n_positive == (expected[1] or 0)
        assert row.is_default == ((share, drop, days) == (0.8, 0.9, 30))


def test_sweep_is_monotone_in_every_threshold(spark):
    path = os.path.join(data_root(), "sf0.01")
    rows = {(r.removal_share, r.price_drop, r.readd_window_days): r.n_positive for r in labels_job.label_threshold_sweep(spark, path).collect()}
    for (s, d, w), n in rows.items():
        for s2 in L.SWEEP_REMOVAL_SHARES:
            if s2 > s:
                assert rows[(s2, d, w)] <= n
        for d2 in L.SWEEP_PRICE_DROPS:
            if d2 > d:
                assert rows[(s, d2, w)] <= n
        for w2 in L.SWEEP_READD_DAYS:
            if w2 > w:
                assert rows[(s, d, w2)] <= n


def test_deployer_history_adds_up_to_labels(spark):
    path = os.path.join(data_root(), "odd")
    hist = labels_job.deployer_label_history(spark, path)
    tot = hist.agg(F.sum("launches"), F.sum("drained_launches")).first()
    labels = labels_job.labels_table(spark, path).where(F.col("t0").isNotNull())
    tokens = spark.read.parquet(os.path.join(path, "tokens.parquet")).where(
        F.col("deployer").isNotNull() & (F.trim("deployer") != "")
    )
    known = labels.join(tokens.select("token_address"), "token_address")
    assert tot[0] == known.count()
    assert (tot[1] or 0) == known.where("is_rug").count()
    assert hist.where(F.col("launches_after_first_drain") > F.col("launches")).count() == 0
    assert hist.groupBy("deployer").count().where("count > 1").count() == 0


def _mirrored(events):
    """The same ledger written with the two sides of the pool swapped."""
    return [dict(e, amount0_delta=e["amount1_delta"], amount1_delta=e["amount0_delta"]) for e in events]


def test_quote_side_label_reads_the_quote_asset_in_both_orientations(spark):
    from tests.scenario import DEPLOYER, QUOTE, T0, TOKEN, drain_events, lp, pool, token, write_folder

    normal = write_folder(spark, {"pools": [pool()], "tokens": [token()], "pool_events": drain_events(), "lp_transfers": [lp(T0, DEPLOYER, 100.0)]})
    row = labels_job.oriented_removal_price_drop(spark, normal).collect()
    assert [(r.token_address, r.quote_side, r.is_rug, r.is_rug_oriented, r.agree) for r in row] == [(TOKEN, "token1", True, True, True)]

    flipped = write_folder(
        spark,
        {
            "pools": [pool(token0=QUOTE, token1=TOKEN)],
            "tokens": [token()],
            "pool_events": _mirrored(drain_events()),
            "lp_transfers": [lp(T0, DEPLOYER, 100.0)],
        },
    )
    row = labels_job.oriented_removal_price_drop(spark, flipped).collect()
    # Side 1 holds the launched token here: the stored reading sees its price rise and misses the drain.
    assert [(r.token_address, r.quote_side, r.is_rug, r.is_rug_oriented, r.agree) for r in row] == [(TOKEN, "token0", False, True, False)]
    assert row[0].liquidity_removed_pct_oriented == pytest.approx(10.5 / 8)


def test_quote_side_label_agrees_where_the_quote_is_side_one(spark):
    path = os.path.join(data_root(), "sf0.01")
    out = labels_job.oriented_removal_price_drop(spark, path)
    assert out.count() == labels_job.labels_table(spark, path).count()
    assert out.where((F.col("quote_side") == "token1") & ~F.col("agree")).count() == 0
