"""Image classifier: a frozen backbone network with a softmax head on its pooled features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse.arrays import softmax, matrix_to_list_array, list_array_to_matrix
from sorthouse.functions.literals import nested_literal
from sorthouse.imaging.networks import Network
from sorthouse.learning.models import LinearModel
from sorthouse.operators import pictures
from sorthouse.operators.uploads import map_uploads
from sorthouse.session import ship_package


@dataclass(frozen=True)
class ImageModel:
    """An image classifier bundled with its resizing and scaling to prevent training-serving skew.

    If ``head`` is None, the network is a complete classifier that outputs probabilities directly.
    """

    model_version: int
    class_names: Sequence[str]
    network: Network
    head: LinearModel | None
    input_format: pictures.InputFormat = pictures.InputFormat()

    def input_steps(self) -> list[pictures.ImageTransform]:
        """Return the transforms that preprocess a decoded image for the network."""
        return self.input_format.steps()

    def probabilities(self) -> pictures.OutputSpec:
        """Return the output spec that computes ``probabilities``, ordered by class index."""
        head = self.head

        def predict_proba(feature_map: np.ndarray) -> tuple:
            pooled = pictures.global_average_pool(feature_map)
            return (softmax(head.scores(pooled[:, None])).ravel() if head else pooled,)

        return pictures.feature_map_output(
            self.network, "probabilities array<double>", predict_proba
        )

    def with_class_names(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "class_names", nested_literal(self.class_names, "array<string>")
        )

    def classify(self, files: DataFrame) -> DataFrame:
        """Add ``probabilities`` (null for files with a ``problem``) and ``class_names``."""
        scored = pictures.map_images(files, self.input_steps(), self.probabilities())
        return self.with_class_names(scored)

    def classify_features(self, df: DataFrame) -> DataFrame:
        """Like ``classify``, but for rows that already contain this network's pooled ``features``."""
        ship_package(df.sparkSession)
        head = self.head

        @F.arrow_udf("array<double>")
        def predict_proba(features: pa.Array) -> pa.Array:
            # Unlike matmul, einsum sums in the same order regardless of a row's batch position.
            scores = np.einsum(
                "cf,rf->cr", head.weights, list_array_to_matrix(features)
            )
            return matrix_to_list_array(softmax(scores + head.intercepts[:, None]).T)

        scored = df.withColumn("probabilities", predict_proba("features")).drop(
            "features"
        )
        return self.with_class_names(scored)

    def classify_uploads(self, uploads: DataFrame) -> DataFrame:
        """Like ``classify``, but also report the ``outcome`` of each upload."""
        return self.with_class_names(
            map_uploads(uploads, self.input_steps(), self.probabilities())
        )
