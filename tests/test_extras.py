"""Extension signals against brute-force versions."""

import collections
import datetime
import os

import duckdb
import numpy as np
import pytest

from drainwatch.operators import extras as X
from drainwatch.plans import extras_job as XJ
from drainwatch.plans import labels_job as LJ
from tests.conftest import data_root

ZERO = "0x" + "0" * 40


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ever_top1_matches_replay(spark, folder_name):
    d = os.path.join(data_root(), folder_name)
    got = {tuple(r) for r in LJ.ever_top1_lp_holders(spark, d).collect()}
    fp = {r["token_address"]: (r["pool_address"], r["t0"]) for r in LJ.first_pool(spark, d).collect()}
    rows = duckdb.sql(
        f"select pool_address, block_time, from_address, to_address, amount from '{d}/lp_transfers.parquet' "
        "order by pool_address, block_number, log_index, tx_hash"
    ).fetchall()
    by_pool = collections.defaultdict(list)
    for r in rows:
        by_pool[r[0]].append(r)
    want = set()
    for tok, (pool, t0) in fp.items():
        if t0 is None:
            continue
        bal = collections.defaultdict(float)
        for _, bt, fa, ta, amt in by_pool.get(pool, []):
            if ta is not None and ta != ZERO and ta != pool:
                bal[ta] += amt
            if fa is not None and fa != ZERO and fa != pool:
                bal[fa] -= amt
            if t0 <= bt <= t0 + datetime.timedelta(days=30):
                pos = [(-b, h) for h, b in bal.items() if b > 0]
                if pos:
                    want.add((tok, min(pos)[1]))
    assert got == want


def test_holder_counts_are_exact(spark, sf01):
    got = {r["token_address"]: r["n_holders"] for r in XJ.approx_holder_counts(spark, sf01).collect()}
    exact = dict(duckdb.sql(
        f"select token_address, count(distinct to_address) from '{sf01}/token_transfers.parquet' "
        f"where to_address is not null and to_address <> '{ZERO}' group by 1").fetchall())
    assert got == exact


def test_swap_quantiles_within_rank_tolerance(spark, sf01):
    got = {r["pool_address"]: r for r in XJ.approx_swap_size_quantiles(spark, sf01).collect()}
    sizes = collections.defaultdict(list)
    for pool, a1 in duckdb.sql(
        f"select pool_address, abs(amount1_delta) from (select distinct * from '{sf01}/pool_events.parquet') "
        "where event_type = 'swap' and amount1_delta is not null and isfinite(amount1_delta)").fetchall():
        sizes[pool].append(a1)
    assert set(got) == set(sizes)
    for pool, xs in sizes.items():
        xs = np.sort(np.array(xs))
        n = len(xs)
        assert got[pool]["n_swaps"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[pool][col]
            lo, hi = np.searchsorted(xs, v, "left") + 1, np.searchsorted(xs, v, "right")
            tol = max(1.0, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_min_history_and_peak_filters(spark, sf001):
    rows = XJ.min_history(spark, sf001).collect()
    assert all(r["t0"] <= datetime.datetime(2024, 4, 1) for r in rows)
    assert all(r["peak_token1_reserve"] >= 2.0 for r in XJ.min_peak_liquidity(spark, sf001).collect())


def test_latest_reading_matches_brute_force(spark):
    from datetime import datetime, timedelta

    base = datetime(2024, 1, 1)
    # Made-up price rows: a busy asset over several days, ties at one instant, a quiet asset, and gaps.
    prices = [("a", base + timedelta(hours=h), float(h % 7 + 1)) for h in range(0, 200, 3)]
    prices += [("a", base + timedelta(hours=30), 99.0), ("b", base + timedelta(days=3), 5.0)]
    markers = [
        ("a", base - timedelta(hours=1), "t_before_any"),
        ("a", base + timedelta(hours=30), "t_at_tie"),
        ("a", base + timedelta(hours=31), "t_same_day"),
        ("a", base + timedelta(days=20), "t_after_gap"),
        ("b", base + timedelta(days=5), "t_quiet"),
        ("b", base + timedelta(days=3, hours=23), "t_quiet_same_day"),
        ("c", base + timedelta(days=1), "t_no_prices"),
        ("a", None, "t_no_time"),
    ]
    markers += [("a", base + timedelta(minutes=17 * k), f"t{k}") for k in range(800)]
    empty = [("a", base + timedelta(hours=32), None)]
    pdf = spark.createDataFrame(prices + empty, "asset_address string, priced_at timestamp_ntz, usd_price double")
    mdf = spark.createDataFrame(markers, "asset_address string, t0 timestamp_ntz, token_address string")
    for hours in (24, 2):
        rows = X.latest_reading(mdf, pdf, "t0", "priced_at", "usd_price", key="asset_address", max_hours=hours).collect()
        expected = {}
        for asset, t, tok in markers:
            seen = [(pt, pr) for a, pt, pr in prices if t and a == asset and pt <= t < pt + timedelta(hours=hours)]
            expected[tok] = max(seen)[1] if seen else None
        assert len(rows) == len(markers) and {r.token_address: r.usd_price for r in rows} == expected


def _launches(spark, *tokens):
    """Made-up launches on 2024-02-01, each in a pool named after its token and by a deployer named after it."""
    t0 = datetime.datetime(2024, 2, 1)
    first_pools = spark.createDataFrame([(t, "pool_" + t, t0) for t in tokens], "token_address string, pool_address string, t0 timestamp_ntz")
    deployers = spark.createDataFrame([(t, "by_" + t) for t in tokens], "token_address string, deployer string")
    return first_pools, deployers


def test_funding_category_by_first_real_transfer(spark):
    first_pools, tokens = _launches(spark, "a", "b", "c", "d", "e", "f")
    january, march = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 3, 1)
    hour = datetime.timedelta(hours=1)
    # Made-up transfers: an empty one and one to oneself come before the real one; the last comes after the launch.
    moves = [
        ("1", january, "someone", "by_a", 0.0), ("2", january + hour, "by_a", "by_a", 1.0), ("3", january + 2 * hour, "bank", "by_a", 1.0),
        ("4", january, "tumbler", "by_b", 1.0), ("5", january, "pool_a", "by_c", 1.0), ("6", january, "vault", "by_d", 1.0),
        ("7", january, "by_a", "by_e", 1.0), ("7", january, "by_a", "by_e", 1.0), ("8", march, "bank", "by_f", 1.0), ("9", january, None, "by_f", 1.0),
    ]
    native = spark.createDataFrame(moves, "tx_hash string, block_time timestamp_ntz, from_address string, to_address string, amount double")
    known = spark.createDataFrame([("bank", "exchange"), ("tumbler", "mixer"), ("vault", "locker")], "address string, category string")
    got = X.funding_source_category(tokens, first_pools, native, known, first_pools.select("pool_address")).collect()
    assert {r.token_address: (r.funder, r.category) for r in got} == {
        "a": ("bank", "exchange"), "b": ("tumbler", "mixer"), "c": ("pool_a", "contract"), "d": ("vault", "contract"),
        "e": ("by_a", "direct"), "f": (None, "unknown"),
    }
    assert len(got) == 6


def test_lock_lasts_until_its_latest_unlock_time(spark):
    first_pools, _ = _launches(spark, "a", "b", "c")
    day = [datetime.datetime(2024, 2, 1) + datetime.timedelta(days=k) for k in range(100)]
    # Made-up locks: one that is prolonged, a shorter one beside it, and one without an unlock time.
    locks = [
        ("pool_a", day[1], "vault", "x", day[31]), ("pool_a", day[20], "vault", "x", day[61]), ("pool_a", day[1], "safe", "y", day[41]),
        ("pool_b", day[1], "vault", "x", None),
    ]
    locks = spark.createDataFrame(locks, "pool_address string, block_time timestamp_ntz, locker string, owner string, unlock_time timestamp_ntz")
    got = {r.token_address: (r.lock_duration_days, r.locker) for r in X.lp_lock_duration(first_pools, locks).collect()}
    assert got == {"a": (60.0, "vault"), "b": (None, "vault"), "c": (0.0, None)}


def test_overlap_reads_addresses_in_any_case(spark):
    labels = spark.createDataFrame([("0xa", True), ("0xb", True), ("0xc", False), ("0xd", False)], "token_address string, is_rug boolean")
    listed = spark.createDataFrame([("0xA ",), ("0xa",), ("0xC",), ("0xother",)], "token_address string")
    got = {r.cell: r.n for r in X.external_overlap(labels, listed).collect()}
    assert got == {"both": 1, "label_only": 1, "list_only": 1, "neither": 1, "listed_without_label": 1}


def test_launch_signals_cover_every_launch(spark, sf01):
    launches = LJ.first_pool(spark, sf01).count()
    liquidity = [r.initial_liquidity_usd for r in XJ.initial_liquidity_usd(spark, sf01).collect()]
    fees = [r.gas_price_gwei for r in XJ.gas_price_at_launch(spark, sf01).collect()]
    assert len(liquidity) == len(fees) == launches
    for values in (liquidity, fees):
        assert sum(v is not None for v in values) > 0.9 * launches
    assert len({r.category for r in XJ.funding_source_category(spark, sf01).collect()}) >= 4
