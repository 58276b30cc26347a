"""Typed access to the ledger tables stored as parquet under one folder (<dir>/<table>.parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS = {
    "quote_assets": T.StructType(
        [
            T.StructField("asset_address", T.StringType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("decimals", T.IntegerType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "tokens": T.StructType(
        [
            T.StructField("token_address", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("decimals", T.IntegerType()),
            T.StructField("total_supply", T.StringType()),
            T.StructField("deployer", T.StringType()),
            T.StructField("deployment_block", T.LongType()),
            T.StructField("deployment_time", _TS),
            T.StructField("contract_verified", T.BooleanType()),
            T.StructField("bytecode_hash", T.StringType()),
            T.StructField("fetched_at", _TS),
        ]
    ),
    "pools": T.StructType(
        [
            T.StructField("pool_address", T.StringType()),
            T.StructField("token0", T.StringType()),
            T.StructField("token1", T.StringType()),
            T.StructField("version", T.StringType()),
            T.StructField("factory", T.StringType()),
            T.StructField("creation_block", T.LongType()),
            T.StructField("creation_time", _TS),
            T.StructField("creation_tx", T.StringType()),
            T.StructField("pool_deployer", T.StringType()),
            T.StructField("fee_tier", T.IntegerType()),
            T.StructField("fetched_at", _TS),
        ]
    ),
    "pool_events": T.StructType(
        [
            T.StructField("pool_address", T.StringType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_time", _TS),
            T.StructField("tx_hash", T.StringType()),
            T.StructField("log_index", T.IntegerType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("sender", T.StringType()),
            T.StructField("recipient", T.StringType()),
            T.StructField("amount0_delta", T.DoubleType()),
            T.StructField("amount1_delta", T.DoubleType()),
        ]
    ),
    "lp_transfers": T.StructType(
        [
            T.StructField("pool_address", T.StringType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_time", _TS),
            T.StructField("tx_hash", T.StringType()),
            T.StructField("log_index", T.IntegerType()),
            T.StructField("from_address", T.StringType()),
            T.StructField("to_address", T.StringType()),
            T.StructField("amount", T.DoubleType()),
        ]
    ),
    "token_transfers": T.StructType(
        [
            T.StructField("token_address", T.StringType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_time", _TS),
            T.StructField("tx_hash", T.StringType()),
            T.StructField("log_index", T.IntegerType()),
            T.StructField("from_address", T.StringType()),
            T.StructField("to_address", T.StringType()),
            T.StructField("amount", T.DoubleType()),
        ]
    ),
    "contract_flags": T.StructType(
        [
            T.StructField("token_address", T.StringType()),
            T.StructField("has_mintable_owner", T.BooleanType()),
            T.StructField("has_pausable", T.BooleanType()),
            T.StructField("has_blacklist", T.BooleanType()),
            T.StructField("has_proxy_pattern", T.BooleanType()),
            T.StructField("owner_renounced", T.BooleanType()),
            T.StructField("raw_response", T.StringType()),
            T.StructField("fetched_at", _TS),
        ]
    ),
    "subgraph_records": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("fetched_at", _TS),
            T.StructField("record", T.StringType()),
        ]
    ),
    "explorer_records": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("fetched_at", _TS),
            T.StructField("record", T.StringType()),
        ]
    ),
    "known_addresses": T.StructType(
        [
            T.StructField("address", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "asset_prices": T.StructType(
        [
            T.StructField("asset_address", T.StringType()),
            T.StructField("priced_at", _TS),
            T.StructField("usd_price", T.DoubleType()),
        ]
    ),
    "network_fees": T.StructType(
        [
            T.StructField("measured_at", _TS),
            T.StructField("gas_price_gwei", T.DoubleType()),
        ]
    ),
    "native_transfers": T.StructType(
        [
            T.StructField("tx_hash", T.StringType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_time", _TS),
            T.StructField("from_address", T.StringType()),
            T.StructField("to_address", T.StringType()),
            T.StructField("amount", T.DoubleType()),
        ]
    ),
    "lp_locks": T.StructType(
        [
            T.StructField("pool_address", T.StringType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_time", _TS),
            T.StructField("tx_hash", T.StringType()),
            T.StructField("locker", T.StringType()),
            T.StructField("owner", T.StringType()),
            T.StructField("amount", T.DoubleType()),
            T.StructField("unlock_time", _TS),
        ]
    ),
    "incident_reports": T.StructType(
        [
            T.StructField("list_name", T.StringType()),
            T.StructField("token_address", T.StringType()),
            T.StructField("reported_at", _TS),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return data_dir.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema, so column types never depend on inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy handle on the ledger tables of one folder: ``Tables(spark, d).pools`` reads pools.parquet."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
