"""Contributions to the boosted trees' score: they add up to it and follow the splits."""

import collections

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from drainwatch.operators import models as ML


def test_contributions_add_up_to_the_raw_score(spark, tmp_path):
    # Made-up rows: high values of a and low values of b make a positive, c says nothing.
    rows = spark.range(600).selectExpr(
        "cast(id as string) token_address", "'test' split", "cast(id % 17 as double) a", "cast(id % 11 as double) b", "1.0D c"
    ).withColumn("y", ((F.col("a") > 8) & (F.col("b") < 6)).cast("double"))
    columns = ["a", "b", "c"]
    features = ML.assemble(rows, columns, fill_zero=False)
    model = GBTClassifier(labelCol="y", maxIter=6, maxDepth=4, stepSize=0.3, seed=1).fit(features)
    path = str(tmp_path / "trees")
    model.save(path)
    found = collections.defaultdict(dict)
    for r in ML.tree_contributions_long(rows, model, path, columns).collect():
        found[r.token_address][r.feature] = r.contribution
    scored = model.transform(features).select("token_address", "y", vector_to_array("rawPrediction")[1].alias("raw")).collect()
    assert len(found) == len(scored) == 600
    base = {round(r.raw - sum(found[r.token_address].values()), 9) for r in scored}
    assert len(base) == 1  # what the trees predict before any split is the same for all
    assert all(found[r.token_address]["a"] > 0 and found[r.token_address]["b"] > 0 for r in scored if r.y == 1)
    assert all(f["c"] == 0 for f in found.values())
