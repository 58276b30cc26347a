"""Jobs that ask how the logistic model ages, and what further launch signals would add to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drainwatch.operators import evaluation as E
from drainwatch.operators import models as ML
from drainwatch.plans import extras_job, features_job
from drainwatch.session import checkpoint_root
from drainwatch.sources.tables import Tables

#: Columns of the launch frame that the model doesn't use yet.
UNUSED_COLUMNS = ["deployer_wallet_age_days", "top5_holder_concentration", "holder_count_t0", "share_supply_in_pool"]


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain month by month and test on the launches of the next one."""
    checkpoint_root(spark)
    return E.walk_forward(features_job.training_frame(spark, data_dir))


def compare_full_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test results of the model with its present columns and with every signal known at launch."""
    checkpoint_root(spark)
    frame = ML.temporal_split(features_job.training_frame(spark, data_dir))
    signals = {
        "n_clone_rugs": features_job.bytecode_clones_of_prior_positives,
        "n_tx": extras_job.deployer_tx_count,
        "initial_liquidity_usd": extras_job.initial_liquidity_usd,
        "gas_price_gwei": extras_job.gas_price_at_launch,
        "category": extras_job.funding_source_category,
    }
    for column, signal in signals.items():
        frame = frame.join(signal(spark, data_dir).select("token_address", column), "token_address", "left")
    quotes = sorted({r[0] for r in Tables(spark, data_dir).quote_assets.select("asset_address").collect() if r[0]})
    frame, funding = E.with_value_columns(frame, "category", E.FUNDING_CATEGORIES)
    frame, quoted = E.with_value_columns(frame, "quote_token", quotes)
    present = list(ML.MODEL_COLUMNS)
    every = [*present, *UNUSED_COLUMNS, *(c for c in signals if c != "category"), *funding, *quoted]
    return E.compare_columns(frame.select("token_address", "split", "is_rug", *every).checkpoint(), {"current": present, "full": every})
