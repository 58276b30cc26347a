"""Shared building blocks of the jobs: the lazily composed relations of the label chain."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from drainwatch.operators import labels as L
from drainwatch.operators import ledger, pools
from drainwatch.params import DEFAULT_PARAMS, LabelParams
from drainwatch.session import checkpoint_root, never_broadcast
from drainwatch.sources.tables import Tables


@dataclass
class LaunchChain:
    """Relations of one data folder, composed lazily and built once per chain object."""

    spark: SparkSession
    data_dir: str
    params: LabelParams = DEFAULT_PARAMS
    _cache: dict = field(default_factory=dict)

    @property
    def t(self) -> Tables:
        return Tables(self.spark, self.data_dir)

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def _kept(self, name, build):
        """Like ``_memo`` for a small relation with many readers: it is computed once and stored as a checkpoint."""
        return self._memo(name, lambda: self.stored(build()))

    def stored(self, rows: DataFrame) -> DataFrame:
        """``rows``, computed once and read from a checkpoint."""
        checkpoint_root(self.spark)
        return never_broadcast(rows.checkpoint())

    @property
    def tokens(self) -> DataFrame:
        return never_broadcast(self.t.tokens)

    @property
    def oriented(self) -> DataFrame:
        return self._memo("oriented", lambda: pools.orient_pairs(self.t.pools, self.t.quote_assets))

    @property
    def first_pools(self) -> DataFrame:
        return self._kept("first_pools", lambda: pools.first_pool(self.oriented))

    @property
    def reserves(self) -> DataFrame:
        return self._memo("reserves", lambda: pools.pool_reserves(self.t.pool_events))

    @property
    def lp_deltas(self) -> DataFrame:
        return self._memo("lp_deltas", lambda: ledger.lp_deltas(self.t.lp_transfers))

    @property
    def lp_balances(self) -> DataFrame:
        return self._memo("lp_balances", lambda: ledger.lp_balances(self.lp_deltas))

    @property
    def token_deltas(self) -> DataFrame:
        return self._memo("token_deltas", lambda: ledger.token_deltas(self.t.token_transfers))

    @property
    def peak_holders(self) -> DataFrame:
        return self._memo(
            "peak", lambda: ledger.peak_lp_holder(self.first_pools, self.lp_balances, self.params.peak_window_days)
        )

    @property
    def privileged(self) -> DataFrame:
        return self._kept("privileged", lambda: ledger.privileged_set(self.first_pools, self.tokens, self.peak_holders))

    @property
    def suspect_events(self) -> DataFrame:
        return self._memo("suspect_events", lambda: L.suspect_events(self.t.pool_events, self.privileged, self.params))

    @property
    def candidates(self) -> DataFrame:
        return self._kept(
            "candidates",
            lambda: L.removal_candidates(pools.pool_reserves(self.suspect_events), self.first_pools, self.privileged, self.params),
        )

    @property
    def prices(self) -> DataFrame:
        return self._memo("prices", lambda: L.removal_price_drop(self.candidates, self.suspect_events, self.params))

    @property
    def collapsed(self) -> DataFrame:
        return self._memo("collapsed", lambda: L.price_collapse_removals(self.candidates, self.prices, self.params))

    @property
    def kept(self) -> DataFrame:
        return self._memo(
            "kept",
            lambda: L.labeled_removals(
                self.collapsed, L.privileged_readds(self.t.pool_events, never_broadcast(self.t.pools), self.privileged), self.params
            ),
        )

    @property
    def first_removals(self) -> DataFrame:
        return self._memo("first_removals", lambda: L.first_removal_per_token(self.kept))

    @property
    def labels(self) -> DataFrame:
        return self._memo("labels", lambda: L.labels(self.first_pools, self.first_removals))

    @property
    def balances_at_t0(self) -> DataFrame:
        return self._memo("balances_t0", lambda: ledger.balances_at_launch(self.t.token_transfers, self.first_pools))
