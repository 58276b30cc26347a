"""Plan checks: no cartesian product or nested-loop join in the jobs, filters reach the parquet scan."""

import pytest

from tests.jobs import job

JOBS = [
    "orient_pairs", "first_pool", "pool_reserves", "lp_balances", "peak_lp_holder", "ever_top1_lp_holders", "privileged_set",
    "token_balances_at_t0", "removal_candidates", "removal_price_drop", "price_collapse_removals", "labeled_removals",
    "first_removal_per_token", "deployer_first_seen", "prior_deployments", "concurrent_deployments_24h", "first_mint",
    "lp_concentration", "lp_concentration_latest", "pool_launch_features", "holder_concentration_at_t0", "contract_features",
    "deployer_tx_count", "first_funder", "lp_lock_duration", "initial_liquidity_usd", "gas_price_at_launch",
    "constraint_violations", "slice_events_after_creation", "normalize_pools", "ingest_subgraph_records",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_pairwise_join(spark, sf001, name):
    df = job(name)(spark, sf001)
    plan = _plan(df)
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans a {bad}"


def test_window_filter_reaches_scan(spark, sf001):
    from drainwatch.plans import quality_job

    plan = _plan(quality_job.slice_created_window(spark, sf001))
    assert "PushedFilters: [IsNotNull(creation_time), GreaterThan(creation_time" in plan


def test_column_pruning_reaches_scan(spark, sf001):
    from drainwatch.plans import labels_job

    plan = _plan(labels_job.token_universe(spark, sf001))
    assert "ReadSchema: struct<token0:string,token1:string>" in plan
