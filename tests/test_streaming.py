"""Streaming jobs over files landing out of order, with repeats and a restart, equal the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from drainwatch.operators import ingest as IN
from drainwatch.plans import labels_job as LJ
from drainwatch.sources.tables import Tables
from drainwatch.streaming import jobs as SJ
from tests import oracle
from drainwatch.plans import duckdb_sql


def _land(spark, df, folder, name, parts, seed):
    """Write ``df`` as ``parts`` files in random order (later files hold newer and older rows alike)."""
    shuffled = df.withColumn("__part", (F.xxhash64(*df.columns, F.lit(seed)) % parts + parts) % parts)
    for i in range(parts):
        shuffled.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}-{i}"))
    return [os.path.join(folder, f"{name}-{i}") for i in range(parts)]


def _rows(df, cols):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_stream_reserves_with_repeats_and_restart(spark, sf001, tmp_path):
    events = Tables(spark, sf001).pool_events
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "out")
    # first half of the files, then a restart with the rest plus a repeated file
    parts = _land(spark, events, str(tmp_path / "staged"), "pool_events", 4, 1)
    import shutil

    os.makedirs(landing)
    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(landing, f"pool_events-{os.path.basename(p)}-{f}"))
    first = SJ.run_aggregate(spark, SJ.pool_reserves_stream(SJ.file_stream(spark, landing, "pool_events")), root + "/r", root + "/ck")
    assert first.count() > 0
    for p in parts[2:] + parts[:1]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(landing, f"pool_events-again-{os.path.basename(p)}-{f}"))
    final = SJ.run_aggregate(spark, SJ.pool_reserves_stream(SJ.file_stream(spark, landing, "pool_events")), root + "/r", root + "/ck")
    con = oracle.duck(sf001)
    oracle.assert_same(final, con, duckdb_sql.STREAM_POOL_RESERVES)


def test_stream_alerts_equal_batch_candidates(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    landing = str(tmp_path / "landing")
    for p in _land(spark, t.pool_events, str(tmp_path / "staged"), "pool_events", 3, 7):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.makedirs(landing, exist_ok=True)
                os.link(os.path.join(p, f), os.path.join(landing, f"pool_events-{os.path.basename(p)}-{f}"))
    got = SJ.removal_alerts(spark, SJ.file_stream(spark, landing, "pool_events"), t.pools, t.quote_assets, t.tokens, t.lp_transfers, str(tmp_path / "out"))
    cols = ["token_address", "pool_address", "removal_time", "tx_hash", "log_index", "remover", "role", "liquidity_removed_pct"]
    assert _rows(got, cols) == _rows(LJ.removal_candidates(spark, sf001), cols)
    emitted = spark.read.parquet(str(tmp_path / "out" / "emitted"))
    assert emitted.count() == emitted.dropDuplicates().count()


def test_stream_ingest_equals_batch_ingest(spark, sf001, tmp_path):
    recs = Tables(spark, sf001).subgraph_records
    landing = str(tmp_path / "landing")
    for p in _land(spark, recs, str(tmp_path / "staged"), "subgraph_records", 3, 5):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.makedirs(landing, exist_ok=True)
                os.link(os.path.join(p, f), os.path.join(landing, f"subgraph_records-{os.path.basename(p)}-{f}"))
    got = SJ.subgraph_ingest(spark, SJ.file_stream(spark, landing, "subgraph_records"), str(tmp_path / "out"))
    want = IN.ingest_pool_events(recs)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    q = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert q.count() == IN.quarantined_records(recs).count()
