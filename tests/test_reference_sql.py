"""Every job that has DuckDB reference SQL returns the same rows as that SQL on the same tables."""

import os

import pytest

from tests import oracle
from tests.conftest import data_root
from tests.jobs import job, sql_names
from drainwatch.plans import duckdb_sql

# The label chain and feature families are also checked on the small folder with nulls and repeated keys.
ODD_CHECKED = {
    "first_pool", "pool_reserves", "lp_balances", "privileged_set", "removal_candidates", "removal_price_drop",
    "labeled_removals", "build_labels", "label_summary", "prior_deployments", "prior_positives",
    "concurrent_deployments_24h", "holder_concentration_at_t0", "deployer_first_seen", "build_features",
    "constraint_violations", "temporal_split", "median_impute", "label_threshold_sweep", "deployer_label_history",
    "study_sample", "drain_damage_report", "operator_clusters",
}


@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql(spark, name):
    folder = os.path.join(data_root(), "sf0.01")
    con = oracle.duck(folder)
    oracle.assert_same(job(name)(spark, folder), con, getattr(duckdb_sql, name.upper()))


@pytest.mark.parametrize("name", sorted(ODD_CHECKED))
def test_matches_reference_sql_on_odd_rows(spark, name):
    folder = os.path.join(data_root(), "odd")
    con = oracle.duck(folder)
    oracle.assert_same(job(name)(spark, folder), con, getattr(duckdb_sql, name.upper()))
