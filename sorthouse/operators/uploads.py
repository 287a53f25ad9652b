"""Image upload validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse.operators.pictures import OutputSpec, ImageTransform, map_images
from sorthouse.operators.requests import OK


def map_uploads(
    uploads: DataFrame, transforms: Sequence[ImageTransform], output_spec: OutputSpec
) -> DataFrame:
    """Validate uploads and apply ``map_images``, adding ``byte_count`` and ``outcome`` columns.

    The outcome is ``ok`` or the first rejection reason. The format is detected from the content,
    never the file extension. The ``output_spec`` columns are null for rejected uploads.
    """
    rejection_reason = F.expr("""CASE
        WHEN file_bytes IS NULL THEN 'no_file'
        WHEN coalesce(file_name, '') = '' THEN 'no_filename'
        WHEN length(file_bytes) = 0 THEN 'empty_file' END""")
    validated_df = uploads.withColumns(
        {
            "outcome": rejection_reason,
            "byte_count": F.length("file_bytes").cast("bigint"),
            "file_bytes": F.when(rejection_reason.isNull(), F.col("file_bytes")),
        }
    )
    outcome = F.coalesce("outcome", "problem", F.lit(OK))
    return (
        map_images(validated_df, transforms, output_spec)
        .withColumn("outcome", outcome)
        .drop("problem")
    )
