"""Streaming jobs over landed parquet files.

Each job reads its source folder as a file stream, keeps its progress in a checkpoint folder (so a restart
neither loses nor double counts rows) and writes its result table through ``foreachBatch``. Repeated rows
are dropped with streaming deduplication (state in the state store; RocksDB when available) or with
anti-joins against the stored table, which makes every batch idempotent when it is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainwatch.functions.exprs import zero_if_missing
from drainwatch.operators import ingest as IN
from drainwatch.operators import labels as L
from drainwatch.operators import ledger, pools
from drainwatch.operators.pools import EVENT_COLUMNS
from drainwatch.params import DEFAULT_PARAMS, LabelParams
from drainwatch.session import read_if_there
from drainwatch.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, table: str, glob: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``table`` from the files that land in the folder ``path`` and match ``glob``."""
    stream = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", glob)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(path)


def _use_rocksdb(spark: SparkSession) -> None:
    try:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    except Exception:
        pass


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    return q


def _overwrite_sink(path: str):
    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return sink


def pool_reserves_stream(events: DataFrame) -> DataFrame:
    """Per pool: reserves, distinct event count and last block time over distinct events."""
    distinct = events.select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)
    return distinct.groupBy("pool_address").agg(
        F.sum(zero_if_missing("amount0_delta")).alias("token0_reserve"),
        F.sum(zero_if_missing("amount1_delta")).alias("token1_reserve"),
        F.count("*").cast("bigint").alias("n_events"),
        F.max("block_time").alias("last_block_time"),
    )


def hourly_activity_stream(events: DataFrame) -> DataFrame:
    """Per (pool, hour): swaps, mints, burns and quote volume over distinct events; late rows update their hour."""
    distinct = events.select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)
    vol = F.when((F.col("event_type") == "swap") & ~F.isnan("amount1_delta"), F.abs("amount1_delta"))
    return distinct.groupBy("pool_address", F.date_trunc("hour", "block_time").alias("hour")).agg(
        F.sum(F.when(F.col("event_type") == "swap", 1).otherwise(0)).cast("bigint").alias("n_swaps"),
        F.sum(F.when(F.col("event_type") == "mint", 1).otherwise(0)).cast("bigint").alias("n_mints"),
        F.sum(F.when(F.col("event_type") == "burn", 1).otherwise(0)).cast("bigint").alias("n_burns"),
        F.sum(vol).alias("quote_volume"),
    )


def run_aggregate(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate in complete mode until the landed files are consumed; the sink table
    always holds the full current result."""
    _use_rocksdb(spark)
    _run(stream.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(out_path)), checkpoint)
    return spark.read.parquet(out_path)


def _append_new(spark: SparkSession, batch: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append rows of ``batch`` whose key is not stored yet; returns the new rows (idempotent on retry)."""
    fresh = batch.dropDuplicates(keys)
    stored = read_if_there(spark, path, fresh.schema)
    if stored is not None:
        fresh = fresh.join(stored.select(*keys), [fresh[k].eqNullSafe(stored[k]) for k in keys], "left_anti")
    fresh.write.mode("append").parquet(path)
    return fresh


def removal_alerts(
    spark: SparkSession,
    events: DataFrame,
    pools_df: DataFrame,
    quote_assets: DataFrame,
    tokens: DataFrame,
    lp_transfers: DataFrame,
    root: str,
    params: LabelParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Alerts for privileged removals of most of a launch pool's quote reserve, as events stream in.

    Each batch stores its new distinct events, recomputes candidates for the pools it touched over their
    stored history (late rows included), writes the current alert set as a new snapshot and appends
    alerts never emitted before to the emitted log. The final snapshot equals the batch removal candidates.
    """
    first = pools.first_pool(pools.orient_pairs(pools_df, quote_assets))
    bal = ledger.lp_balances(ledger.lp_deltas(lp_transfers))
    priv = ledger.privileged_set(first, tokens, ledger.peak_lp_holder(first, bal, params.peak_window_days))
    first.write.mode("overwrite").parquet(root + "/static/first_pool")
    priv.write.mode("overwrite").parquet(root + "/static/privileged")
    alert_cols = ["token_address", "pool_address", "removal_time", "tx_hash", "log_index", "remover", "role", "liquidity_removed_pct"]
    alert_key = ["token_address", "pool_address", "tx_hash", "log_index", "remover", "role", "removal_time"]

    def handle(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        first_s = s.read.parquet(root + "/static/first_pool")
        priv_s = s.read.parquet(root + "/static/privileged")
        _append_new(s, batch.select(*EVENT_COLUMNS), root + "/events", EVENT_COLUMNS)
        stored = s.read.parquet(root + "/events")
        touched = batch.select("pool_address").distinct()
        hist = stored.join(touched, "pool_address", "left_semi")
        suspect = L.suspect_events(hist, priv_s, params)
        cands = L.removal_candidates(pools.pool_reserves(suspect), first_s, priv_s, params).select(*alert_cols)
        keep, snaps = None, read_if_there(s, root + "/alerts", cands.withColumn("epoch", F.lit(epoch)).schema)
        if snaps is not None:
            snaps = snaps.where(F.col("epoch") < epoch)
            last = snaps.agg(F.max("epoch")).first()[0]
            keep = None if last is None else snaps.where(F.col("epoch") == last).drop("epoch").join(touched, "pool_address", "left_anti")
        current = cands if keep is None else keep.select(*alert_cols).unionByName(cands)
        current.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").parquet(f"{root}/alerts/epoch={epoch}")
        _append_new(s, cands, root + "/emitted", alert_key)

    _run(events.writeStream.foreachBatch(handle), root + "/checkpoint")
    snap = spark.read.parquet(root + "/alerts")
    last = snap.agg(F.max("epoch").alias("__e"))
    return snap.join(F.broadcast(last), snap["epoch"] == last["__e"]).select(*alert_cols)


def subgraph_ingest(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Raw records landing as files: quarantine unreadable ones, keep one event per (event_type, record_id)
    (the latest fetched copy), so a record landing again in a later snapshot adds nothing."""
    cols = ["event_type", "record_id", "version", "pool_address", "block_time", "tx_hash", "sender", "recipient", "amount0_delta", "amount1_delta"]

    def handle(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        _append_new(s, IN.quarantined_records(batch), root + "/quarantine", ["source_file", "line_no", "fetched_at"])
        rows = IN.event_rows_with_origin(batch)
        _append_new(s, rows, root + "/event_copies", ["event_type", "record_id", "fetched_at", "source_file", "line_no"])

    _run(records.writeStream.foreachBatch(handle), root + "/checkpoint")
    copies = spark.read.parquet(root + "/event_copies")
    latest = copies.groupBy("event_type", "record_id").agg(F.max_by(F.struct(*cols), IN.latest_order()).alias("r"))
    return latest.select(*[F.col("r." + c).alias(c) for c in cols])
