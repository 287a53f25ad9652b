"""Tests that results are unchanged after task failures or loss of cached executor blocks."""

from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pytest
from sorthouse.learning import boosting
from sorthouse.operators.pictures import InputFormat
from sorthouse.sources.storage import Storage
from tests.support import table


def test_boosting_recovers_from_cache_eviction_and_cleans_up_checkpoints(
    spark, training_data
):
    booster = boosting.Booster(training_data.examples)
    params = boosting.BoostingParams(max_depth=1, n_estimators=230)
    expected = booster.fit(params)
    sc = spark.sparkContext
    initial_checkpoints = set(Storage(spark).child_names(sc.getCheckpointDir()))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(booster.fit, params)
        while wait([future], timeout=0.2).not_done:
            for rdd_id in sc._jsc.getPersistentRDDs():
                sc._jsc.env().blockManager().master().removeRdd(rdd_id, True)
    features = training_data.features
    assert np.array_equal(future.result().scores(features), expected.scores(features))
    assert set(Storage(spark).child_names(sc.getCheckpointDir())) <= initial_checkpoints


def test_parallel_fits_with_unequal_rounds_recover_from_cache_eviction(
    spark, training_data, monkeypatch
):
    specs = [
        boosting.FitSpec(
            boosting.BoostingParams(max_depth=1, n_estimators=rounds), fold, [rounds]
        )
        for fold, rounds in enumerate([120, 60, 5])
    ]
    booster = boosting.Booster(training_data.examples)
    sc = spark.sparkContext
    expected_results = booster.fit_all(specs)

    monkeypatch.setattr(boosting, "_MIN_SCORES_PER_TASK", 1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(booster.fit_all, specs)
        while wait([future], timeout=0.2).not_done:
            for rdd_id in sc._jsc.getPersistentRDDs():
                sc._jsc.env().blockManager().master().removeRdd(rdd_id, True)
    for spec, actual, expected in zip(
        specs, future.result(), expected_results, strict=True
    ):
        assert [t.tolist() for t in actual.forest.trees] == [
            t.tolist() for t in expected.forest.trees
        ]
        rounds = spec.params.n_estimators
        assert actual.tallies[rounds] == pytest.approx(expected.tallies[rounds])
