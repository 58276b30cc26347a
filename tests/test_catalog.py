"""The pool catalog, tokens from explorer answers, monthly tables, as-of readings and linked groups against plain versions."""

import json
import os
import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from drainwatch.functions.as_of import last_reading
from drainwatch.functions.components import smallest_reachable
from drainwatch.operators import ingest
from drainwatch.plans import ingest_job, study_job
from drainwatch.sources.tables import Tables
from drainwatch.sources.versions import publish, read_published
from tests.conftest import data_root


def as_rows(frame):
    return Counter(map(str, frame.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_pools(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    batch = ingest.fetched_pools(t.subgraph_records).cache()
    merged = ingest.merge_pools(t.pools, batch).cache()
    assert as_rows(ingest.merge_pools(merged, batch)) == as_rows(merged)

    stored, new = {}, {r["pool_address"]: r for r in batch.collect()}
    for row in t.pools.collect():
        if row["pool_address"] not in stored or row["fetched_at"] > stored[row["pool_address"]]["fetched_at"]:
            stored[row["pool_address"]] = row
    found = {r["pool_address"]: r for r in merged.collect()}
    assert len(found) == merged.count() and found.keys() == stored.keys() | new.keys()
    for address, row in found.items():
        old, fresh = stored.get(address), new.get(address)
        wins = fresh if fresh and (not old or fresh["fetched_at"] >= old["fetched_at"]) else old
        assert [row[c] for c in ("token0", "version", "creation_time", "fee_tier", "fetched_at")] == [
            wins[c] for c in ("token0", "version", "creation_time", "fee_tier", "fetched_at")]
        assert row["factory"] == (old["factory"] if old else None)

    older = batch.withColumn("fetched_at", batch["fetched_at"] - timedelta(days=9999))
    known = merged.join(t.pools.select("pool_address"), "pool_address", "left_semi")
    assert as_rows(ingest.merge_pools(known, older).join(known.select("pool_address"), "pool_address", "left_semi")) == as_rows(known)


def test_versions_are_replaced_in_one_step(spark, tmp_path):
    root = str(tmp_path)
    assert read_published(spark, root) is None
    publish(spark.range(3), root)
    publish(read_published(spark, root).where("id > 0"), root)
    spark.range(9).write.parquet(f"{root}/data/stopped")  # a run that stopped before it published
    assert sorted(r[0] for r in read_published(spark, root).collect()) == [1, 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokens_from_explorer_answers(spark, folder, tmp_path):
    path = os.path.join(data_root(), folder)
    created, sources = {}, {}
    for r in sorted(Tables(spark, path).explorer_records.collect(), key=lambda r: (r["fetched_at"], r["source_file"], r["line_no"])):
        try:
            answer = json.loads(r["record"])
        except (ValueError, TypeError):
            continue
        if "action=getcontractcreation_" in r["source_file"]:
            created.update({c["contractAddress"].lower(): c for c in answer if c.get("contractAddress")})
        elif "action=getsourcecode_" in r["source_file"]:
            sources[re.search("address=([^_]*)", r["source_file"])[1].lower()] = answer
    expected = Counter()
    for address, c in created.items():
        source = (sources.get(address) or [{}])[0]
        time = c.get("timestamp") and datetime.fromtimestamp(int(c["timestamp"]), UTC).replace(tzinfo=None)
        block = c.get("blockNumber") and int(c["blockNumber"])
        expected[(address, source.get("ContractName"), (c.get("contractCreator") or "").lower(), block, time, bool(source.get("SourceCode")))] += 1
    assert Counter(map(tuple, ingest_job.normalize_tokens(spark, path, str(tmp_path)).collect())) == expected


def test_months_hold_the_table(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else datetime(2024, 1 + i % 4, 3)) for i in range(40)]
    table = spark.createDataFrame(rows, "id int, t0 timestamp_ntz")
    for _ in range(2):
        stored = study_job.write_months(table, str(tmp_path / "all"))
        assert as_rows(stored.drop("launch_month")) == as_rows(table)
    assert {r[0] for r in stored.select("launch_month").collect()} == {None, "2024-01", "2024-02", "2024-03", "2024-04"}
    again = study_job.write_months(table.where("month(t0) = 2 and id > 20"), str(tmp_path / "all"), whole=False)
    assert as_rows(again.drop("launch_month")) == as_rows(table.where("t0 is null or month(t0) <> 2 or id > 20"))


def test_last_reading_carries_over_days(spark):
    start, dice = datetime(2024, 1, 1), random.Random(3)
    series = [(k, start + timedelta(days=d), v) for k in "ab" for d, v in ((0, 1.0), (9, 2.0), (9, 2.5), (10, None), (11, float("nan")), (30, 3.0))]
    rows = [(i, dice.choice(["a", "a", "a", "b", "c", None]), start + timedelta(hours=dice.randint(-50, 1000))) for i in range(300)]
    rows += [(300, "a", start + timedelta(days=9)), (301, "a", None)]
    asked = spark.createDataFrame(rows, "id int, key string, at timestamp_ntz").repartition(5)
    found = last_reading(asked, spark.createDataFrame(series, "key string, since timestamp_ntz, price double"), "key", "at", "since", "price")
    good = [s for s in series if s[2] is not None and s[2] == s[2]]
    expected = {i: max(((t, v) for k, t, v in good if k == key and at and t <= at), default=(None, None))[1] for i, key, at in rows}
    assert {r["id"]: r["price"] for r in found.collect()} == expected and found.count() == len(rows)


def test_linked_groups_match_union_find(spark):
    dice = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (200, 200), (None, 7)]
    links += [(dice.randint(300, 500), dice.randint(300, 500)) for _ in range(90)]
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None:
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    found = smallest_reachable(spark.createDataFrame(links, "a int, b int")).collect()
    assert dict(map(tuple, found)) == {x: top(x) for x in parent} and len(found) == len(parent)
