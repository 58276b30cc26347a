"""Point-in-time laws of the feature families."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from drainwatch.operators import features as FE
from drainwatch.operators import ledger
from drainwatch.plans import features_job as FJ
from drainwatch.plans import labels_job as LJ
from tests.conftest import data_root
from tests.scenario import DEPLOYER, T0, TOKEN, h, pool, token, write_folder

ZERO = "0x" + "0" * 40


def _transfer(at, frm, to, amount, n):
    return dict(token_address=TOKEN, block_number=n, block_time=at, tx_hash=f"0xt{n}", log_index=n, from_address=frm, to_address=to, amount=amount)


def test_balance_snapshot_ignores_transfers_after_launch(spark):
    transfers = [_transfer(T0 - h(3), ZERO, DEPLOYER, 1000.0, 1), _transfer(T0 - h(2), DEPLOYER, "0xa", 100.0, 2),
                 _transfer(T0 + h(2), DEPLOYER, "0xb", 999.0, 3)]
    folder = write_folder(spark, {"pools": [pool()], "tokens": [token()], "token_transfers": transfers})
    got = {r["holder"]: r["balance"] for r in LJ.token_balances_at_t0(spark, folder).collect()}
    assert got == {DEPLOYER: 900.0, "0xa": 100.0}


def test_prior_positives_count_only_earlier_drains(spark):
    t0 = datetime(2024, 6, 1)
    pools = spark.createDataFrame([("0xnew", t0)], "token_address string, t0 timestamp_ntz")
    tokens = spark.createDataFrame(
        [("0xnew", DEPLOYER, t0 - timedelta(days=1), None), ("0xold", DEPLOYER, t0 - timedelta(days=120), None),
         ("0xlater", DEPLOYER, t0 + timedelta(days=10), None)],
        "token_address string, deployer string, deployment_time timestamp_ntz, bytecode_hash string",
    )
    labels = spark.createDataFrame(
        [("0xold", True, t0 - timedelta(days=90)), ("0xlater", True, t0 + timedelta(days=20)), ("0xnew", False, None)],
        "token_address string, is_rug boolean, removal_time timestamp_ntz",
    )
    got = FE.prior_positives(tokens, pools, labels).collect()
    assert [(r["token_address"], r["n_prior_rugs"]) for r in got] == [("0xnew", 1)]


def test_concurrent_deployments_counts_a_burst_at_one_instant(spark):
    t0 = datetime(2024, 3, 1, 12)
    fp = spark.createDataFrame([("0xa", t0), ("0xz", None)], "token_address string, t0 timestamp_ntz")
    rows = [("0xa", t0 - timedelta(hours=1))] + [(f"0xb{i}", t0 - timedelta(hours=24)) for i in range(50)] + [
        ("0xc", t0 - timedelta(hours=24, seconds=1)), ("0xd", t0), ("0xe", t0 + timedelta(seconds=1)), ("0xf", None)]
    tokens = spark.createDataFrame(rows, "token_address string, deployment_time timestamp_ntz")
    got = {r["token_address"]: r["concurrent_token_deployments_24h"] for r in FE.concurrent_deployments_24h(tokens, fp).collect()}
    assert got == {"0xa": 51, "0xz": 0}


def test_adding_rows_after_launch_never_changes_features(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.001")
    base = FJ.compose_features(FJ.LaunchChain(spark, src), LJ.labels_table(spark, src))
    # Copy the folder and append made-up rows dated after every launch: transfers, events and LP moves.
    late = datetime(2030, 1, 1)
    folder = str(tmp_path / "late")
    from drainwatch.sources.tables import Tables

    t = Tables(spark, src)
    for name in ["quote_assets", "tokens", "pools", "contract_flags", "subgraph_records"]:
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    t.token_transfers.unionByName(
        t.token_transfers.limit(50).withColumn("block_time", F.lit(late)).withColumn("tx_hash", F.concat(F.lit("0xlate"), F.col("tx_hash")))
    ).write.parquet(f"{folder}/token_transfers.parquet")
    t.pool_events.unionByName(
        t.pool_events.limit(50).withColumn("block_time", F.lit(late)).withColumn("tx_hash", F.concat(F.lit("0xlate"), F.col("tx_hash")))
    ).write.parquet(f"{folder}/pool_events.parquet")
    t.lp_transfers.unionByName(
        t.lp_transfers.limit(20).withColumn("block_time", F.lit(late)).withColumn("tx_hash", F.concat(F.lit("0xlate"), F.col("tx_hash")))
    ).write.parquet(f"{folder}/lp_transfers.parquet")
    # Labels of earlier drains are allowed inputs: reuse the original labels.
    after = FJ.compose_features(FJ.LaunchChain(spark, folder), LJ.labels_table(spark, src))
    cols = [c for c in base.columns]
    a = sorted(tuple(r) for r in base.select(*cols).collect())
    b = sorted(tuple(r) for r in after.select(*cols).collect())
    assert a == b


def test_lp_balances_sum_to_net_shares(spark, sf001):
    deltas = ledger.lp_deltas(LJ.LaunchChain(spark, sf001).t.lp_transfers)
    bal = ledger.lp_balances(deltas)
    last = bal.groupBy("pool_address", "holder").agg(F.max_by("balance", F.struct("block_number", "log_index", "tx_hash", "delta")).alias("b"))
    net = deltas.groupBy("pool_address", "holder").agg(F.sum("delta").alias("n"))
    for r in last.join(net, ["pool_address", "holder"]).collect():
        assert r["b"] == pytest.approx(r["n"], rel=1e-9, abs=1e-6)
