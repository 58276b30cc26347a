"""Raw record ingest against a plain-Python reading of the same records."""

import json
import os
from datetime import datetime, timezone

import duckdb
import pytest

from drainwatch.operators import ingest as IN
from drainwatch.sources.raw_records import fingerprint, is_valid_json
from drainwatch.sources.tables import Tables
from tests.conftest import data_root


def _records(folder):
    return duckdb.sql(f"select source_file, line_no, fetched_at, record from '{folder}/subgraph_records.parquet'").fetchall()


def _parse(r):
    try:
        return json.loads(r)
    except ValueError:
        return None


def _expected_events(rows):
    best = {}
    for src, line, fetched, rec in rows:
        j = _parse(rec)
        if j is None:
            continue
        name = src.rsplit("/", 1)[-1]
        entity = name.split("_", 1)[0]
        version = src.split("/")[2]
        if entity not in ("mints", "burns", "swaps"):
            continue
        params = dict(p.split("=", 1) for p in name[:-5].split("_")[1:] if "=" in p)
        pool = (params.get("pair") or params.get("pool") or "").lower() or None
        kind = entity[:-1]
        for e in j.get(entity) or []:
            def f(k):
                try:
                    return float(e[k])
                except (KeyError, TypeError, ValueError):
                    return None

            def sub(a, b):
                return None if a is None or b is None else a - b

            def neg(a):
                return None if a is None else -a

            if kind == "mint":
                a0, a1 = f("amount0"), f("amount1")
            elif kind == "burn":
                a0, a1 = neg(f("amount0")), neg(f("amount1"))
            elif version == "v2":
                a0, a1 = sub(f("amount0In"), f("amount0Out")), sub(f("amount1In"), f("amount1Out"))
            else:
                a0, a1 = f("amount0"), f("amount1")
            actor = None
            if kind != "swap":
                for k in ("sender", "to", "owner"):
                    if e.get(k):
                        actor = e[k].lower()
                        break
            ts = datetime.fromtimestamp(int(e["timestamp"]), tz=timezone.utc).replace(tzinfo=None) if e.get("timestamp") else None
            tx = (e.get("transaction") or {}).get("id")
            row = (kind, e.get("id"), version, pool, ts, tx.lower() if tx else None, actor, actor,
                   None if a0 is None else round(a0, 9), None if a1 is None else round(a1, 9))
            key = (kind, e["id"])
            order = (fetched, src, line)
            if key not in best or order > best[key][0]:
                best[key] = (order, row)
    return [v[1] for v in best.values()]


def _key(row):
    return tuple((v is None, v if v is not None else 0) if not isinstance(v, str) else (False, v) for v in row)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingest_matches_plain_python(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    got = IN.ingest_pool_events(Tables(spark, folder).subgraph_records).collect()
    got = sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in got), key=_key)
    assert got == sorted(_expected_events(_records(folder)), key=_key)


def test_quarantine_holds_exactly_the_unreadable_records(spark, sf01):
    bad = {(s, l) for s, l, _, r in _records(sf01) if _parse(r) is None}
    got = {(r["source_file"], r["line_no"]) for r in IN.quarantined_records(Tables(spark, sf01).subgraph_records).collect()}
    assert got == bad and len(bad) > 0


def test_fingerprint_laws(spark):
    # Made-up records: key order and spacing do not matter, string case does, a cut-off text does not parse.
    recs = [
        ('{"a": 1, "b": {"x": "Y", "z": [1, 2]}}',),
        ('{ "b":{"z":[1,2],"x":"Y"} ,"a":1 }',),
        ('{"a": 1, "b": {"x": "y", "z": [1, 2]}}',),
        ('{"a": 2, "b": {"x": "Y", "z": [1, 2]}}',),
        ('{"a": 1, "b": {"x": "Y"',),
    ]
    df = spark.createDataFrame([("graph/2024-01-01/v2/swaps_pair=0xab_lastTs=0.json", i, datetime(2024, 1, 2), r) for i, (r,) in enumerate(recs)],
                               "source_file string, line_no int, fetched_at timestamp_ntz, record string")
    fps = {r["line_no"]: r["fingerprint"] for r in IN.record_fingerprints(df).collect()}
    assert set(fps) == {0, 1, 2, 3}
    assert fps[0] == fps[1] and fps[0] != fps[2] and fps[0] != fps[3]
    assert all(len(f) == 16 and f == f.lower() for f in fps.values())
    latest = IN.latest_record_per_fingerprint(df.unionByName(df)).collect()
    assert sorted(r["n_copies"] for r in latest) == [2, 2, 4]


def test_only_one_whole_json_value_is_valid(spark):
    # Made-up records, some followed by text that must not be overlooked.
    good = ['{"a":1}', ' {"a":[1,{"b":null}]} ', "[]", '"x"', "12"]
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}] xyz', '{"a":1},"x"] xyz', '{"a":', "", " ", None]
    rows = spark.createDataFrame([(r,) for r in good + bad], "record string")
    assert {r.record for r in rows.where(is_valid_json("record")).collect()} == set(good)
    assert {r.record for r in rows.where(~is_valid_json("record")).collect()} == set(bad)


def test_inventory_reads_path_parts(spark, sf01):
    inv = IN.snapshot_record_inventory(Tables(spark, sf01).subgraph_records)
    row = inv.where("entity = 'swaps' AND parsed").first()
    assert row["version"] in ("v2", "v3") and row["record_kind"] == "swaps" and row["n_items"] >= 1
    assert ("pair" in row["file_params"]) or ("pool" in row["file_params"])
    assert inv.count() == len(_records(sf01))


def test_equal_numbers_share_a_fingerprint_and_others_do_not(spark):
    """Made-up records: those of a group hold equal values, those of different groups don't."""
    groups = [
        ['{"a":1}', '{"a": 1.0}', '{"a":1e0}', '{"a":10E-1}'], ['{"a":"1.0"}'], ['{"a":"1e0"}'], ['{"a":15000000}', '{"a":1.5e7}'],
        ['{"a":0.00001}', '{"a":1e-5}'], ['{"a":[-2,"x 3.0 \\" 4.0"]}', '{"a":[-2e0,"x 3.0 \\" 4.0"]}'], ['{"a":[-2,"x 3 \\" 4"]}'],
        ["1e300"], ["10000000000000000000000", "1e22"], ["10000000000000000000001"], ["0.12345678901234567891"], ["0.12345678901234567892"],
    ]
    rows = [(k, record) for k, group in enumerate(groups) for record in group]
    found = {(r[0], r[1]) for r in spark.createDataFrame(rows, "k int, record string").select("k", fingerprint("record")).collect()}
    assert len(found) == len({print_ for _, print_ in found}) == len(groups)
