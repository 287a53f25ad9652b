"""Stages that integrate this library with ``pyspark.ml`` pipelines, tuners and evaluators."""

from __future__ import annotations

import json
from dataclasses import fields

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sorthouse.learning.artifact import Artifact
from sorthouse.learning.boosting import BoostingParams, fit_boosted_trees
from sorthouse.learning.examples import training_examples
from sorthouse.operators import metrics
from sorthouse.operators.features import FeatureState, fit_feature_state
from sorthouse.operators.fields import CUSTOMER_ROLES, FieldRoles
from sorthouse.operators.labels import class_labels, filter_labelled
from sorthouse.operators.scoring import score
from sorthouse.sources.registry import REGISTRY_SCHEMA


def _param(name: str, doc: str, converter=TypeConverters.toString) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that accepts params as keyword arguments and uses them for persistence."""

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)


class _HasRoles(Params):
    roles = _param(
        "roles", "the fields of a FieldRoles as JSON; the customer roles if unset"
    )

    def _field_roles(self) -> FieldRoles:
        if not self.isSet("roles"):
            return CUSTOMER_ROLES
        return FieldRoles(**json.loads(self.getOrDefault("roles")))


class FeatureEncoder(_Stage, Estimator, _HasRoles, HasFeaturesCol):
    """Fits imputation values, statistics and category levels; the model adds a feature vector."""

    standardize = _param(
        "standardize", "whether numbers become z-scores", TypeConverters.toBoolean
    )

    def __init__(self, standardize: bool = True, **params: object) -> None:
        super().__init__(standardize=standardize, **params)

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        standardize = self.getOrDefault("standardize")
        state = fit_feature_state(dataset, self._field_roles(), standardize=standardize)
        return FeatureEncoderModel(
            state=state.to_json(), featuresCol=self.getFeaturesCol()
        )


class FeatureEncoderModel(_Stage, Model, HasFeaturesCol):
    state = _param("state", "the fitted FeatureState as JSON")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = FeatureState.from_json(self.getOrDefault("state"))
        encoded = state.transform(dataset.withColumn("_input", F.struct("*")))
        return encoded.select(
            "_input.*", array_to_vector("features").alias(self.getFeaturesCol())
        )


class BoostedTreesClassifier(
    _Stage, Estimator, _HasRoles, HasLabelCol, HasPredictionCol, HasProbabilityCol
):
    """Multiclass boosted trees trained on raw feature columns. Labels must be class indexes.

    Unset params use the defaults from ``BoostingParams``.
    """

    max_depth = _param("max_depth", "the depth of each tree", TypeConverters.toInt)
    min_child_weight = _param(
        "min_child_weight", "a child's least Hessian", TypeConverters.toFloat
    )
    learning_rate = _param(
        "learning_rate", "the factor on every leaf", TypeConverters.toFloat
    )
    n_estimators = _param(
        "n_estimators", "the number of trees per class", TypeConverters.toInt
    )
    reg_alpha = _param("reg_alpha", "the L1 penalty on leaves", TypeConverters.toFloat)
    reg_lambda = _param(
        "reg_lambda", "the L2 penalty on leaves", TypeConverters.toFloat
    )

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        explicit_params = [
            field.name for field in fields(BoostingParams) if self.isSet(field.name)
        ]
        params = BoostingParams(
            **{name: self.getOrDefault(name) for name in explicit_params}
        )
        label_col = self.getLabelCol()
        train_df = filter_labelled(dataset, label_col).withColumn(
            label_col, F.col(label_col).cast("int")
        )
        labels = [
            str(index)
            for index in range(1 + max(map(int, class_labels(train_df, label_col))))
        ]
        state = fit_feature_state(train_df, self._field_roles(), standardize=False)
        with training_examples(train_df, state, label_col, labels) as examples:
            artifact = Artifact(
                self.uid, labels, state, fit_boosted_trees(examples, params)
            )
        return BoostedTreesModel(
            artifact=json.dumps(_registry_table([artifact.to_row()]).to_pylist()),
            predictionCol=self.getPredictionCol(),
            probabilityCol=self.getProbabilityCol(),
        )


class BoostedTreesModel(_Stage, Model, HasPredictionCol, HasProbabilityCol):
    artifact = _param("artifact", "the model's registry row as JSON")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        artifact = Artifact.from_row(
            _registry_table(json.loads(self.getOrDefault("artifact")))
        )
        return score(dataset, artifact).select(
            *(dataset[index] for index in range(len(dataset.columns))),
            F.col("prediction").cast("double").alias(self.getPredictionCol()),
            array_to_vector(F.map_values("probabilities")).alias(
                self.getProbabilityCol()
            ),
        )


class BalancedAccuracyEvaluator(_Stage, Evaluator, HasLabelCol, HasPredictionCol):
    """Computes the mean recall over the true classes, which MLlib's evaluator does not provide."""

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions = dataset.select(
            self.getLabelCol(), self.getPredictionCol(), F.lit(0.0)
        )
        summary = metrics.summarize(predictions.toDF("label", "prediction", "loss"), [])
        return summary.first().balanced_accuracy


def _registry_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(REGISTRY_SCHEMA))
    )
