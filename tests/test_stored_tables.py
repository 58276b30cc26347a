"""Stored results follow their input: folders don't mix, changed data is seen, and tables may be many files."""

import os
import shutil

import pytest

from drainwatch.operators import models
from drainwatch.plans import labels_job, streaming_job

TABLES = ("quote_assets", "tokens", "pools", "pool_events", "lp_transfers", "token_transfers")


@pytest.fixture
def folder(spark, sf001, tmp_path):
    """A copy of the tables whose pool events are a folder of several files."""
    for table in TABLES:
        if table != "pool_events":
            shutil.copy(f"{sf001}/{table}.parquet", tmp_path)
    spark.read.parquet(f"{sf001}/pool_events.parquet").repartition(3).write.parquet(f"{tmp_path}/pool_events.parquet")
    return str(tmp_path)


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_labels_of_two_folders_and_of_changed_data(spark, sf001, folder):
    first = labels_job.build_labels(spark, sf001)
    before = rows(first)
    assert rows(labels_job.build_labels(spark, folder)) == before
    assert rows(first) == before
    assert rows(labels_job.labels_table(spark, folder)) == before
    spark.read.parquet(f"{sf001}/pools.parquet").limit(5).write.parquet(f"{folder}/fewer")
    os.remove(f"{folder}/pools.parquet")
    os.rename(f"{folder}/fewer", f"{folder}/pools.parquet")
    assert labels_job.labels_table(spark, folder).count() <= 5


def test_streams_read_tables_of_one_file_or_many(spark, sf001, folder):
    totals = [
        {r.pool_address: r.n_events for r in streaming_job.stream_pool_reserves(spark, f).withColumnRenamed("event_count", "n_events").collect()}
        for f in (sf001, folder)
    ]
    assert totals[0] and totals[0] == totals[1]


def test_trees_stop_when_the_calibration_loss_no_longer_falls(spark):
    data = spark.range(600).selectExpr(
        "case when id % 3 = 0 then 'calibration' else 'train' end as split", "hash(id) % 100 / 100D as a", "hash(id, 7) % 100 / 100D as b",
        "cast(hash(id) % 100 + hash(id, 9) % 80 > 0 as boolean) as is_rug",
    )
    model = models.fit_boosted_trees(data, ["a", "b"], rounds=40, depth=2, patience=5, first_rounds=10)
    assert 1 < model.getNumTrees <= 40
