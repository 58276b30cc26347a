"""Lookup of jobs by name across the plan modules, for tests."""

import importlib

PLAN_MODULES = ["labels_job", "features_job", "model_job", "evaluation_job", "ingest_job", "quality_job", "extras_job", "study_job", "streaming_job"]


def job(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module("drainwatch.plans." + m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def sql_names():
    from drainwatch.plans import duckdb_sql

    return sorted(k.lower() for k in dir(duckdb_sql) if k.isupper() and not k.startswith("_") and k != "ZERO")
