"""Early cuts lose no row that a later join needs, and the jobs on launches move, sort and broadcast little."""

from datetime import datetime

from drainwatch.functions.cutoffs import rows_until
from drainwatch.operators import extras as X
from drainwatch.operators import models as ML
from drainwatch.plans.chain import LaunchChain
from drainwatch.plans.features_job import compose_features
from drainwatch.streaming import jobs as SJ
from tests.scenario import POOL2, STRANGER, T0, drain_events, event, h, pool, token, write_folder


def test_rows_until_keeps_listed_keys_up_to_their_last_time(spark):
    at = [datetime(2024, 1, day) for day in range(1, 5)]
    rows = spark.createDataFrame([("a", t) for t in at] + [("a", None), ("b", at[0]), (None, at[0])], "key string, time timestamp_ntz")
    limits = spark.createDataFrame([("a", at[0]), ("a", at[2]), ("a", None), ("c", at[3])], "name string, last timestamp_ntz")
    got = rows_until(rows, "key", "time", limits).collect()
    assert sorted((r.key, str(r.time)) for r in got) == sorted([("a", str(t)) for t in at[:3]] + [("a", "None")])


def two_launches(spark):
    # A second launch trades a lot, but only a stranger burns there; trades long after the drain don't matter either.
    quiet = [event("swap", T0 + h(i), 5.0, -0.1, pool_address=POOL2) for i in range(50)]
    quiet += [event("burn", T0 + h(60), -1.0, -9.0, STRANGER, pool_address=POOL2), event("swap", T0 + h(900), 1.0, -0.1)]
    return write_folder(spark, {
        "pools": [pool(), pool(POOL2, token0="0xother")], "tokens": [token(), token("0xother")], "pool_events": drain_events() + quiet,
    })


def test_only_pools_with_a_privileged_burn_are_replayed(spark):
    chain = LaunchChain(spark, two_launches(spark))
    assert chain.suspect_events.count() == 5
    assert [r.token_address for r in chain.labels.where("is_rug").collect()] == ["0xtoken"]


def test_alerts_replay_only_pools_with_a_privileged_burn(spark, monkeypatch, tmp_path):
    replayed, replay, folder = [], SJ.pools.pool_reserves, two_launches(spark)
    monkeypatch.setattr(SJ.pools, "pool_reserves", lambda events: replayed.append(events.count()) or replay(events))
    t = LaunchChain(spark, folder).t
    events = SJ.file_stream(spark, folder + "/pool_events.parquet", "pool_events")
    alerts = SJ.removal_alerts(spark, events, t.pools, t.quote_assets, t.tokens, t.lp_transfers, str(tmp_path))
    assert replayed == [5] and {r.token_address for r in alerts.collect()} == {"0xtoken"}


def test_transactions_after_the_last_launch_are_not_counted_through(spark, monkeypatch):
    counted, count = [], X.count_preceding
    monkeypatch.setattr(X, "count_preceding", lambda events, *rest, **options: counted.append(events.count()) or count(events, *rest, **options))
    sent = [(f"0x{i}", "0xdep", "0xb", T0 + h(i)) for i in range(-2, 30)] + [("0xin", "0xa", "0xdep", T0 - h(1)), ("0xother", "0xa", "0xb", T0 - h(1))]
    got = X.deployer_tx_count(
        spark.createDataFrame([("0xtoken", "0xdep")], "token_address string, deployer string"),
        spark.createDataFrame(sent, "tx_hash string, from_address string, to_address string, block_time timestamp_ntz"),
        spark.createDataFrame([("0xtoken", T0)], "token_address string, t0 timestamp_ntz"),
    )
    assert [r.n_tx for r in got.collect()] == [3] and counted == [4]


def test_tables_that_grow_with_launches_are_not_broadcast(spark, capsys):
    chain = LaunchChain(spark, two_launches(spark))
    chain.first_pools.join(chain.t.lp_transfers, "pool_address").join(chain.tokens, "token_address").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_feature_families_are_stored_before_they_meet(spark, capsys):
    chain = LaunchChain(spark, two_launches(spark))
    features = compose_features(chain, chain.labels)
    features.explain()
    assert features.count() == 2 and "Window" not in capsys.readouterr().out


def test_standardized_values_meet_by_token(spark, capsys):
    rows = spark.createDataFrame([("a", "train", 1, 1.0, None), ("b", "test", 0, 3.0, 4.0)], "token_address string, split string, is_rug int, x double, y double")
    z = rows.select("token_address", "split", "is_rug", *[(rows[c] * 10).alias(c) for c in "xy"])
    long = ML.standardized_long(rows, z, ["x", "y"])
    long.explain()
    assert "Broadcast" not in capsys.readouterr().out
    want = [("a", "train", "x", 1.0, 10.0), ("a", "train", "y", None, None), ("b", "test", "x", 3.0, 30.0), ("b", "test", "y", 4.0, 40.0)]
    assert [tuple(r) for r in long.orderBy("token_address", "feature").collect()] == want
