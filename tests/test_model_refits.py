"""Bootstrap stability and family ablation: well-formed, complete and the same on every run."""

import os

from drainwatch.operators import models as ML
from drainwatch.plans import model_job
from tests.conftest import data_root


def test_bootstrap_stability_is_well_formed_and_repeatable(spark):
    path = os.path.join(data_root(), "sf0.01")
    first = {r.feature: (r.top5_share, r.mean_rank) for r in model_job.bootstrap_feature_stability(spark, path, replicates=4).collect()}
    again = {r.feature: (r.top5_share, r.mean_rank) for r in model_job.bootstrap_feature_stability(spark, path, replicates=4).collect()}
    assert first == again
    assert set(first) <= set(ML.MODEL_COLUMNS)
    # every replicate names exactly five features
    assert abs(sum(share for share, _ in first.values()) - 5.0) < 1e-9
    assert all(0 < share <= 1 and 1 <= rank <= 5 for share, rank in first.values())


def test_ablation_has_every_family_and_the_full_model(spark):
    path = os.path.join(data_root(), "sf0.01")
    rows = model_job.ablation_metrics(spark, path).collect()
    families = {r.family_removed for r in rows}
    assert families == {"none", *ML.FEATURE_FAMILIES}
    metrics_per_family = {f: sorted(r.metric for r in rows if r.family_removed == f) for f in families}
    assert len({tuple(v) for v in metrics_per_family.values()}) == 1
