"""Drain-rule scenarios built as tiny ledgers; each negative case fails on exactly one condition."""

from datetime import timedelta

import pytest

from drainwatch.plans import labels_job as J
from tests.scenario import (DEPLOYER, POOL, POOL2, QUOTE, QUOTE2, STRANGER, T0, TOKEN, drain_events, event, h, lp, pool,
                            token, write_folder)


def _labels(spark, folder):
    return {r["token_address"]: r for r in J.build_labels(spark, folder, folder + "/out").collect()}


def test_drain_is_positive_with_share_above_one(spark):
    folder = write_folder(spark, {"pools": [pool()], "tokens": [token()], "pool_events": drain_events(), "lp_transfers": [lp(T0, DEPLOYER, 100.0)]})
    row = _labels(spark, folder)[TOKEN]
    assert row["is_rug"] is True
    assert row["liquidity_removed_pct"] == pytest.approx(10.5 / 8)
    assert row["price_drop_pct"] == pytest.approx(1 - 0.00005 / 0.01)
    assert row["rug_remover"] == DEPLOYER


def test_readd_in_another_pool_of_the_token_undoes_the_removal(spark):
    events = drain_events() + [event("mint", T0 + h(24), 10.0, 1.0, DEPLOYER, pool_address=POOL2)]
    pools = [pool(), pool(POOL2, TOKEN, QUOTE2, created=T0 + h(20))]
    folder = write_folder(spark, {"pools": pools, "tokens": [token()], "pool_events": events, "lp_transfers": [lp(T0, DEPLOYER, 100.0)]})
    assert _labels(spark, folder)[TOKEN]["is_rug"] is False


@pytest.mark.parametrize("offset,expected", [(timedelta(days=30), False), (timedelta(days=30, seconds=1), True)])
def test_readd_window_is_inclusive(spark, offset, expected):
    removal = T0 + h(3)
    events = drain_events() + [event("mint", removal + offset, 10.0, 1.0, DEPLOYER, pool_address=POOL2)]
    pools = [pool(), pool(POOL2, TOKEN, QUOTE2, created=T0 + h(20))]
    folder = write_folder(spark, {"pools": pools, "tokens": [token()], "pool_events": events, "lp_transfers": [lp(T0, DEPLOYER, 100.0)]})
    assert _labels(spark, folder)[TOKEN]["is_rug"] is expected


def test_unprivileged_burner_is_negative(spark):
    lps = [lp(T0, DEPLOYER, 100.0), lp(T0, STRANGER, 5.0)]
    folder = write_folder(spark, {"pools": [pool()], "tokens": [token()], "pool_events": drain_events(burner=STRANGER), "lp_transfers": lps})
    assert _labels(spark, folder)[TOKEN]["is_rug"] is False


def test_no_swap_in_the_hour_before_is_never_positive(spark):
    events = [e for e in drain_events() if e["block_time"] != T0 + h(2)]
    folder = write_folder(spark, {"pools": [pool()], "tokens": [token()], "pool_events": events, "lp_transfers": [lp(T0, DEPLOYER, 100.0)]})
    assert _labels(spark, folder)[TOKEN]["is_rug"] is False


def test_blank_addresses_never_match(spark):
    # A blank deployer and a blank burner must not make the burner privileged.
    events = drain_events(burner="")
    folder = write_folder(spark, {"pools": [pool(deployer="")], "tokens": [token(deployer="")], "pool_events": events, "lp_transfers": []})
    assert _labels(spark, folder)[TOKEN]["is_rug"] is False
    assert J.privileged_set(spark, folder).count() == 0


def test_orientation_rules(spark):
    pools = [
        pool("0xp1", token0=QUOTE, token1="0xa"),
        pool("0xp2", token0="0xb", token1=QUOTE),
        pool("0xp3", token0=QUOTE2, token1=QUOTE),
        pool("0xp4", token0="0xc", token1="0xd"),
    ]
    folder = write_folder(spark, {"pools": pools})
    got = {r["pool_address"]: (r["subject_token"], r["quote_token"]) for r in J.orient_pairs(spark, folder).collect()}
    assert got == {"0xp1": ("0xa", QUOTE), "0xp2": ("0xb", QUOTE), "0xp3": (QUOTE2, QUOTE)}


def test_first_pool_puts_null_creation_last(spark):
    pools = [pool("0xp1", created=None), pool("0xp2", created=T0 + h(5)), pool("0xp0", token0="0xother", created=None)]
    folder = write_folder(spark, {"pools": pools})
    got = {r["token_address"]: (r["pool_address"], r["t0"]) for r in J.first_pool(spark, folder).collect()}
    assert got[TOKEN] == ("0xp2", T0 + h(5))
    assert got["0xother"] == ("0xp0", None)


def test_transaction_events_share_the_net_reserve(spark):
    events = [event("mint", T0, 10.0, 1.0, DEPLOYER, tx="0xsame"), event("swap", T0, 5.0, -0.5, tx="0xsame"), event("swap", T0 + h(1), 1.0, -0.1)]
    folder = write_folder(spark, {"pools": [pool()], "pool_events": events})
    rows = sorted(J.pool_reserves(spark, folder).collect(), key=lambda r: (r["block_time"], r["log_index"]))
    assert [r["token1_reserve"] for r in rows] == pytest.approx([0.5, 0.5, 0.4])
    assert rows[0]["token1_reserve_before"] is None
    assert rows[1]["token1_reserve_before"] == pytest.approx(0.5)
    assert rows[2]["token1_reserve_before"] == pytest.approx(0.5)


def test_zero_reserve_burn_never_divides(spark):
    events = [event("burn", T0 + h(1), -1.0, -1.0, DEPLOYER)]
    folder = write_folder(spark, {"pools": [pool()], "tokens": [token()], "pool_events": events, "lp_transfers": [lp(T0, DEPLOYER, 1.0)]})
    assert J.removal_candidates(spark, folder).count() == 0
    assert _labels(spark, folder)[TOKEN]["is_rug"] is False
