"""drainwatch: launch-risk analytics for automated market-maker ledgers, built on Spark DataFrames.

The package turns pool, liquidity and token-transfer tables into a rule-based drain label per launched token,
point-in-time features, a calibrated classifier with ranking metrics, and per-token risk scores.

Layout:
  sources/    readers for the ledger tables and landed raw indexer records
  functions/  column expressions and distributed ranking helpers shared by operators
  operators/  pure DataFrame -> DataFrame building blocks (pools, ledgers, labels, features, models, metrics)
  plans/      jobs of (spark, data_dir) that compose operators over the stored tables
  streaming/  Structured Streaming versions of the incremental jobs
"""

from drainwatch.params import LabelParams

__all__ = ["LabelParams"]
