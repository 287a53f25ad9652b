"""Transformations for image DataFrames.

Files are decoded in the JVM. A 224x224 image is 600 KB of floats, so ``map_images`` then applies
all transforms and computes the output in one Arrow pass: only the requested output returns to the
JVM, and pixels are never shuffled. Transforms read their parameters from Spark columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sorthouse import limits
from sorthouse.arrays import raise_mmap_threshold
from sorthouse.functions.draws import uniform
from sorthouse.imaging import geometry
from sorthouse.imaging.networks import Network
from sorthouse.jvm import get_java_steps
from sorthouse.session import broadcast_object, ship_package

IMAGE_SIZE = 224
IMAGE_SEED = 42
INFERENCE_BATCH_SIZE = 32

UNDECODABLE = "undecodable"
PREDICTION_FAILED = "prediction_failed"

_STATUS_SCHEMA = "width int, height int, problem string, error string"

# Buffered results are flushed to the JVM when they reach this size.
_BATCH_BYTES = 8 * 2**20

# The PNG signature, then the length and type of the IHDR chunk, which holds the dimensions.
_PNG_HEADER_PREFIX = b"\x89PNG\r\n\x1a\n\x00\x00\x00\x0dIHDR"


@dataclass(frozen=True)
class ImageTransform:
    """``change(image, *settings)`` returns a new image; ``settings`` are evaluated per row."""

    change: Callable[..., np.ndarray]
    settings: Sequence[Column]


@dataclass(frozen=True)
class OutputSpec:
    """``measure`` takes up to ``batch_size`` images and returns one ``schema`` row per image."""

    schema: str
    measure: Callable[[Sequence[np.ndarray]], Iterable[tuple]]
    batch_size: int = 1


def resize(
    size: int = IMAGE_SIZE, resize_filter: str | Column = geometry.BILINEAR
) -> ImageTransform:
    return ImageTransform(geometry.resize, [F.lit(size), F.lit(resize_filter)])


def divide(divisor: float | Column) -> ImageTransform:
    return ImageTransform(geometry.divide, [F.lit(divisor)])


@dataclass(frozen=True)
class InputFormat:
    """A network's input preprocessing: resize to a square, then rescale the pixel values."""

    image_size: int = IMAGE_SIZE
    resize_filter: str = geometry.BILINEAR
    pixel_divisor: float = 1.0

    def __post_init__(self) -> None:
        if self.resize_filter not in geometry.RESIZE_FILTERS:
            raise ValueError(
                f"The resize filter must be one of {geometry.RESIZE_FILTERS}."
            )
        if min(self.image_size, self.pixel_divisor) <= 0:
            raise ValueError("The image size and the pixel divisor must be positive.")

    def steps(self, *extra_transforms: ImageTransform) -> list[ImageTransform]:
        """Return the preprocessing transforms: resize, any ``extra_transforms``, then rescale."""
        resize_transform = resize(self.image_size, self.resize_filter)
        return [resize_transform, *extra_transforms, divide(self.pixel_divisor)]


def _per_image_output(
    schema: str, output_fn: Callable[[np.ndarray], tuple]
) -> OutputSpec:
    return OutputSpec(schema, partial(map, output_fn))


def _flatten_pixels(image: np.ndarray) -> np.ndarray:
    return image.transpose(1, 2, 0).astype(np.float32, order="C").ravel()


def _channel_means(image: np.ndarray) -> np.ndarray:
    return image.mean(axis=(1, 2), dtype=np.float64)


SIZE_ONLY = _per_image_output("", lambda image: ())

# All pixel values in (y, x, channel) order. This column can be passed back to ``map_images``.
TENSOR = _per_image_output(
    "tensor struct<height:int,width:int,pixels:array<float>>",
    lambda image: ((*image.shape[1:], _flatten_pixels(image)),),
)

# A compact fingerprint of a tensor: its channel means and the pixels along its diagonal.
SUMMARY = _per_image_output(
    "channel_means array<double>, diagonal array<double>",
    lambda image: (
        _channel_means(image),
        image.diagonal(0, 1, 2).T.ravel().astype(np.float64),
    ),
)

CHANNEL_MOMENTS = _per_image_output(
    "channel_means array<double>, channel_stds array<double>",
    lambda image: (
        _channel_means(image),
        [channel.std(dtype=np.float64) for channel in image],
    ),
)


def feature_map_output(
    network: Network, schema: str, output_fn: Callable[[np.ndarray], tuple]
) -> OutputSpec:
    """Build an output that runs batched inference and applies ``output_fn`` to each feature map."""
    return OutputSpec(
        schema,
        lambda batch: map(output_fn, network.feature_maps(batch)),
        INFERENCE_BATCH_SIZE,
    )


def feature_maps(network: Network) -> OutputSpec:
    schema = (
        "map_height int, map_width int, channel_count int, feature_map array<float>"
    )
    return feature_map_output(
        network, schema, lambda fmap: (*fmap.shape, np.float32(fmap).ravel())
    )


def pooled_features(network: Network) -> OutputSpec:
    return feature_map_output(
        network, "features array<double>", lambda fmap: (global_average_pool(fmap),)
    )


def global_average_pool(feature_map: np.ndarray) -> np.ndarray:
    """Return the mean of each channel."""
    return feature_map.mean(axis=(0, 1), dtype=np.float64)


def decode_images(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the decoded ``picture`` column.

    ``map_images`` does this automatically; call it before duplicating rows to decode only once.
    """
    spark = files_df.sparkSession
    max_pixels = min(limits.PIXELS.value(spark), limits.PIXELS.default)
    image = get_java_steps(spark).decodePicture(F.col("file_bytes")._jc, max_pixels)
    return files_df.withColumn("picture", Column(image)).drop("file_bytes")


def map_images(
    images_df: DataFrame, transforms: Sequence[ImageTransform], output: OutputSpec
) -> DataFrame:
    """Transform each image and replace ``file_bytes``, ``picture`` or ``tensor`` with the output.

    Also adds the original ``width`` and ``height``, and a ``problem`` for each row whose output is
    null: ``undecodable``, ``too_large``, or ``prediction_failed`` with the ``error`` message from
    a transform or the output function. A bad file neither fails the job nor affects other rows.
    """
    source_col = "tensor" if "tensor" in images_df.columns else "picture"
    if source_col not in images_df.columns:
        images_df = decode_images(images_df)
    added_schema = StructType.fromDDL(
        ", ".join(filter(None, [_STATUS_SCHEMA, output.schema]))
    )
    passthrough_schema = images_df.drop(source_col, *added_schema.names).schema
    if source_col == "picture" and not transforms and output is SIZE_ONLY:
        status_exprs = [
            "picture.width",
            "picture.height",
            "picture.problem",
            "string(NULL) AS error",
        ]
        return images_df.select(*passthrough_schema.names, *map(F.expr, status_exprs))

    ship_package(images_df.sparkSession)
    param_cols = [
        F.struct(
            *(param.alias(f"_{i}") for i, param in enumerate(transform.settings))
        ).alias(f"_step{n}")
        for n, transform in enumerate(transforms)
    ]
    broadcast_output = broadcast_object(images_df.sparkSession, output)
    mapper = _ImageMapper(
        [transform.change for transform in transforms],
        broadcast_output,
        to_arrow_schema(added_schema),
    )
    input_df = images_df.select(source_col, *param_cols, *passthrough_schema.names)
    return input_df.mapInArrow(
        mapper, StructType(passthrough_schema.fields + added_schema.fields)
    )


@dataclass
class _RowState:
    """Per-row processing state: the current image and its output values, or the failure reason."""

    picture: np.ndarray | None = None
    size: tuple = (None, None)
    failure: tuple = (None, None)
    values: tuple = ()

    def fail(self, error: Exception) -> None:
        # Running out of memory does not indicate a bad image, so let Spark retry the task.
        if isinstance(error, MemoryError):
            raise error
        self.picture, self.failure = None, (
            PREDICTION_FAILED,
            f"{type(error).__name__}: {error}",
        )


@dataclass
class _ImageMapper:
    """Maps Arrow batches laid out as: image, each transform's parameters, passthrough columns."""

    changes: Sequence[Callable[..., np.ndarray]]
    output: Broadcast[OutputSpec]
    added: pa.Schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_mmap_threshold()
        for batch in batches:
            passthrough = batch.select(range(1 + len(self.changes), batch.num_columns))
            rows, buffered_bytes = [], 0
            for end, row in enumerate(self._results(batch), start=1):
                rows.append(row)
                buffered_bytes += _array_bytes(row)
                if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                    columns = map(pa.array, zip(*rows), self.added.types)
                    yield pa.record_batch(
                        [*passthrough[end - len(rows) : end].columns, *columns],
                        names=passthrough.schema.names + self.added.names,
                    )
                    rows, buffered_bytes = [], 0

    def _results(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        for rows in batched(self._changed_rows(batch), self.output.value.batch_size):
            if valid_rows := [row for row in rows if row.picture is not None]:
                self._measure(valid_rows)
            for row in rows:
                result = (*row.size, *row.failure, *row.values)
                yield result + (None,) * (len(self.added) - len(result))

    def _changed_rows(self, batch: pa.RecordBatch) -> Iterator[_RowState]:
        """Transform rows, reusing shared stages for consecutive rows of one image (e.g. epochs)."""
        transform_params = [
            batch.column(1 + depth).to_pylist() for depth in range(len(self.changes))
        ]
        stage_cache: list[np.ndarray] = []
        sources = batch.column(0)
        for index, source in enumerate(sources):
            if problem := _get_problem(source):
                yield _RowState(failure=(problem, None))
                continue
            if index == 0 or not source.equals(sources[index - 1]):
                stage_cache = [_to_image_array(source)]
            _, height, width = stage_cache[0].shape
            row = _RowState(size=(width, height))
            try:
                for depth, (transform_fn, params) in enumerate(
                    zip(self.changes, transform_params), start=1
                ):
                    if depth == len(stage_cache) or params[index] != params[index - 1]:
                        del stage_cache[depth:]
                        stage_cache.append(
                            transform_fn(stage_cache[-1], *params[index].values())
                        )
                row.picture = stage_cache[-1]
            except Exception as error:
                row.fail(error)
            yield row

    def _measure(self, rows: Sequence[_RowState]) -> None:
        """Compute outputs for a batch; on failure, retry each image alone to isolate bad rows."""
        try:
            results = list(self.output.value.measure([row.picture for row in rows]))
        except Exception as error:
            if len(rows) == 1:
                rows[0].fail(error)
            else:
                for row in rows:
                    self._measure([row])
        else:
            for row, values in zip(rows, results, strict=True):
                row.values = values


def _get_problem(source: pa.StructScalar) -> str | None:
    if not source.is_valid:
        return UNDECODABLE
    return source["problem"].as_py() if "problem" in source else None


def _to_image_array(source: pa.StructScalar) -> np.ndarray:
    size = source["height"].as_py(), source["width"].as_py()
    if "pixels" in source:
        return (
            source["pixels"]
            .values.to_numpy()
            .reshape(*size, 3)
            .transpose(2, 0, 1)
            .copy()
        )
    channels = np.frombuffer(source["samples"].as_buffer(), np.uint8).reshape(-1, *size)
    return np.broadcast_to(channels, (3, *size))


def _array_bytes(value: object) -> int:
    if isinstance(value, tuple):
        return sum(map(_array_bytes, value))
    return getattr(value, "nbytes", 8)


def is_decoded() -> Column:
    """Return whether ``map_images`` decoded the row's image."""
    return F.isnotnull("width")


def has_output() -> Column:
    """Return whether ``map_images`` produced an output for the row."""
    return F.isnull("problem")


def filter_decodable(mapped_df: DataFrame) -> DataFrame:
    """Drop undecodable files from the result of ``map_images``.

    Intended for results with nowhere to quarantine bad rows, so any other problem raises an error.
    """
    error_expr = F.raise_error(F.concat_ws(": ", "problem", "error"))
    should_keep = F.when(has_output(), True).when(
        F.col("problem") == UNDECODABLE, False
    )
    return mapped_df.where(should_keep.otherwise(error_expr)).drop("problem", "error")


# Augmentations in the order they are applied, each with the sampling range of its parameter.
AUGMENTATIONS = {
    "flipped": (geometry.flip, 0.0, 1.0),
    "angle": (geometry.rotate, -18.0, 18.0),
    "zoom": (geometry.zoom, 0.9, 1.1),
    "contrast": (geometry.adjust_contrast, 0.9, 1.1),
}


def sample_augmentations(
    images_df: DataFrame,
    key_cols: Sequence[str],
    names: Sequence[str] = tuple(AUGMENTATIONS),
    seed: int = IMAGE_SEED,
) -> DataFrame:
    """Add a column with a deterministically sampled parameter for each named augmentation."""
    params = {
        name: uniform(seed, name, key_cols, *AUGMENTATIONS[name][1:]) for name in names
    }
    if "flipped" in params:
        params["flipped"] = params["flipped"] < 0.5
    return images_df.withColumns(params)


def augment(names: Sequence[str] = tuple(AUGMENTATIONS)) -> list[ImageTransform]:
    """Return transforms that apply the sampled augmentations. A null parameter is a no-op."""

    def skip_if_null(
        transform_fn: Callable[..., np.ndarray],
    ) -> Callable[..., np.ndarray]:
        return lambda image, param: (
            image if param is None else transform_fn(image, param)
        )

    return [
        ImageTransform(skip_if_null(AUGMENTATIONS[name][0]), [F.col(name)])
        for name in names
    ]


def size_histogram(files_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count files by the ``width`` and ``height`` in their headers, without decoding them."""
    content = F.col("file_bytes")

    def read_int32(position: int) -> Column:
        hex_digits = F.hex(F.substring(content, position, 4))
        return F.when(
            F.length(hex_digits) == 8, F.conv(hex_digits, 16, 10).try_cast("int")
        )

    # PNG stores its dimensions at a fixed offset, while JPEG requires scanning the segments.
    width, height = (read_int32(len(_PNG_HEADER_PREFIX) + offset) for offset in (1, 5))
    is_png = (
        F.startswith(content, F.lit(_PNG_HEADER_PREFIX))
        & width.isNotNull()
        & height.isNotNull()
    )
    scanned_size = Column(get_java_steps(files_df.sparkSession).statedSize(content._jc))
    size = F.when(
        is_png, F.struct(width.alias("width"), height.alias("height"))
    ).otherwise(scanned_size)
    sizes_df = files_df.select(*group_cols, size.alias("size"))
    return sizes_df.groupBy(*group_cols, "size.width", "size.height").agg(
        F.count("*").alias("file_count")
    )
