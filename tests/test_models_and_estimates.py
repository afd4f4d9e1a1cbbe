"""Model laws and estimate error bounds at sf0.01, where exact answers are not fixed."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from basketlab.plans import stores


def test_forest_predictions_within_label_range(spark, sf001, tmp_out):
    scored = stores.basket_size_forest(spark, sf001, model_dir=tmp_out + "/forest")
    rows = scored.collect()
    labels = [r.basket_size for r in rows]
    assert len(rows) > 0 and all(r.prediction is not None for r in rows)
    assert min(labels) - 1e-9 <= min(r.prediction for r in rows)
    assert max(r.prediction for r in rows) <= max(labels) + 1e-9
    from pyspark.ml import PipelineModel

    probe = spark.read.parquet(tmp_out + "/forest/probe")
    again = PipelineModel.load(tmp_out + "/forest/model").transform(probe.drop("prediction"))
    assert again.first().prediction == pytest.approx(probe.first().prediction)


def test_store_clusters_assign_nearest_centre(spark, sf001, tmp_out):
    got = stores.store_clusters(spark, sf001, model_dir=tmp_out + "/km").collect()
    feats = {r.store_id: r.features for r in stores.store_features(spark, sf001).collect()}
    centres = {(r.cluster_id, (r.centre_lighting, r.centre_snowthrower, r.centre_golf)) for r in got if r.cluster_id is not None}
    assert 1 <= len({c for c, _ in centres}) <= 4
    assert len(centres) == len({c for c, _ in centres})
    cvec = {c: np.array(v) for c, v in centres}
    for r in got:
        f = feats[r.store_id]
        if f is None:
            assert r.cluster_id is None
            continue
        d = {c: np.linalg.norm(np.array(f) - v) for c, v in cvec.items()}
        assert d[r.cluster_id] <= min(d.values()) + 1e-6


def test_cluster_centres_and_new_store(spark, sf001):
    centres = stores.store_cluster_centres(spark, sf001).collect()
    points = [r.features for r in stores.store_features(spark, sf001).collect() if r.features is not None]
    assert sum(r.stores for r in centres) == len(points)
    lo, hi = np.min(points, axis=0), np.max(points, axis=0)
    for r in centres:
        c = np.array([r.lighting, r.snowthrower, r.golf])
        assert np.all(c >= lo - 1e-6) and np.all(c <= hi + 1e-6)
    new = stores.score_new_store(spark, sf001).first()
    assert 0 <= new.cluster_id <= 3


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{sf001}/invoice_lines.parquet')")
    return c


def _within(est, exact):
    rel = [abs(est[k] - v) / v if v else float(est[k] != 0) for k, v in exact.items()]
    return max(rel), sum(r <= 0.10 for r in rel) / len(rel)


def test_cluster_profiles_match_their_members(spark, sf001):
    from basketlab.operators import models
    from basketlab.operators.stores import department_features
    from basketlab.sources.tables import read_table

    feats = department_features(read_table(spark, sf001, "store_departments")).cache()
    model = models.fit_store_clusters(models.store_points(feats))
    assigned = models.assign_clusters(model, feats)
    profiles = {r.cluster_id: r for r in models.cluster_profiles(assigned, feats).collect()}
    members = {}
    vecs = {r.store_id: r.features for r in feats.collect()}
    for r in assigned.collect():
        if r.cluster_id is not None:
            members.setdefault(r.cluster_id, []).append(vecs[r.store_id])
    assert set(profiles) == set(members)
    for cid, pts in members.items():
        p = profiles[cid]
        assert p.stores == len(pts)
        means = np.mean(np.array(pts), axis=0)
        assert [p.mean_lighting, p.mean_snowthrower, p.mean_golf] == pytest.approx(list(means))
