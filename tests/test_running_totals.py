"""Per-key running sums split a hot key over partitions and still equal a plain sequential running sum."""

import random

from pyspark.sql import functions as F

from drainwatch.functions.ranking import keyed_running_totals


def test_keyed_running_totals_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    # One key holds most rows, so it must span several range partitions; a few keys have a single row.
    for i in range(600):
        rows.append(("hot", i, float(rnd.randint(-5, 9))))
    for k in range(40):
        for i in range(rnd.randint(1, 6)):
            rows.append((f"k{k:02d}", i, float(rnd.randint(-3, 3))))
    rows.append(("zz", 0, 0.0))
    df = spark.createDataFrame(rows, "key string, seq int, v double")
    out = keyed_running_totals(df, ["key"], [F.col("seq")], {"acc": F.col("v")}, num_partitions=6)
    got = {(r.key, r.seq): (r.acc, r.acc_before) for r in out.collect()}
    assert len(got) == len(rows)
    expected = {}
    by_key: dict[str, list] = {}
    for key, seq, v in rows:
        by_key.setdefault(key, []).append((seq, v))
    for key, items in by_key.items():
        total = 0.0
        before = None
        for seq, v in sorted(items):
            total += v
            expected[(key, seq)] = (total, before)
            before = total
    assert got == expected


def test_top_k_per_key_matches_sorting_each_key(spark):
    from drainwatch.functions.ranking import top_k_per_key

    rnd = random.Random(11)
    # One key with many rows and repeated values, small keys with fewer rows than k.
    rows = [("hot", f"h{i:04d}", float(rnd.randint(0, 20))) for i in range(500)]
    rows += [(f"k{k}", f"h{i}", float(rnd.randint(0, 3))) for k in range(10) for i in range(rnd.randint(1, 4))]
    df = spark.createDataFrame(rows, "key string, holder string, balance double")
    out = top_k_per_key(df, ["key"], [F.col("balance").desc(), F.col("holder")], 5, spread_by="holder", buckets=8)
    got = sorted((r.key, r.rank, r.holder) for r in out.collect())
    expected = []
    for key in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[2], r[1]))[:5]
        expected += [(key, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(expected)
