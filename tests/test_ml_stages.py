"""Tests for the custom ML stages in MLlib pipelines and hyperparameter tuning."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from sorthouse import ml
from sorthouse.operators.labels import label_index
from tests.support import generate_random_customers


@pytest.fixture(scope="module")
def rows(spark):
    return generate_random_customers(spark, 400).withColumn(
        "label", label_index("segmentation", "ABC")
    )


def test_pipeline_output_is_unchanged_after_save_and_load(rows, tmp_path):
    model = Pipeline(
        stages=[ml.FeatureEncoder(), DecisionTreeClassifier(maxDepth=3)]
    ).fit(rows)
    model.save(str(tmp_path / "model"))
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(rows)
    assert scored_df.collect() == model.transform(rows).collect()
    assert scored_df.select(rows.columns).collect() == rows.collect()
    assert ml.BalancedAccuracyEvaluator().evaluate(scored_df) > 0.7


def test_boosted_trees_can_be_tuned_with_mllib_evaluator(rows, tmp_path):
    classifier = ml.BoostedTreesClassifier(n_estimators=10)
    grid = ParamGridBuilder().addGrid(classifier.learning_rate, [0.001, 0.3]).build()
    evaluator = MulticlassClassificationEvaluator(metricName="logLoss")
    tuner = TrainValidationSplit(
        estimator=classifier, estimatorParamMaps=grid, evaluator=evaluator
    )
    tuned_model = tuner.setSeed(1).fit(rows)
    assert tuned_model.validationMetrics[1] < 0.8 < tuned_model.validationMetrics[0]
    tuned_model.bestModel.save(str(tmp_path / "model"))
    loaded_model = ml.BoostedTreesModel.load(str(tmp_path / "model"))
    assert (
        loaded_model.transform(rows).collect()
        == tuned_model.bestModel.transform(rows).collect()
    )
