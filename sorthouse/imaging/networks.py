"""Frozen backbone networks that compute one feature map (y, x, channel) per image."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import batched
from typing import NamedTuple, Protocol

import numpy as np

# Input values per batch for networks with a dynamic batch size, so layers fit in the CPU cache.
_VALUES_PER_BATCH = 2**19


class Network(Protocol):
    """Interface for an image model's frozen backbone. Implementations must be picklable."""

    def feature_maps(self, images: Sequence[np.ndarray]) -> Sequence[np.ndarray]: ...


class PatchLayer(NamedTuple):
    """Weights (output channel, input) for non-overlapping patches flattened as (y, x, channel)."""

    patch: int
    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True, eq=False)
class PatchNetwork:
    """A stack of patch projection layers, each followed by softplus."""

    layers: Sequence[PatchLayer]

    @cached_property
    def _kernels(self) -> list[np.ndarray]:
        """Weights reshaped to (input, output channel), with inputs in (channel, y, x) order."""
        return [
            weights.reshape(len(weights), patch_size * patch_size, -1).T.reshape(
                -1, len(weights)
            )
            for patch_size, weights, _ in self.layers
        ]

    def feature_maps(self, images: Sequence[np.ndarray]) -> Sequence[np.ndarray]:
        return list(map(self._feature_map, images))

    def _feature_map(self, image: np.ndarray) -> np.ndarray:
        activations = image
        for (patch_size, _, bias), kernel in zip(self.layers, self._kernels):
            rows = activations.shape[1] // patch_size
            cols = activations.shape[2] // patch_size
            cropped = activations[:, : rows * patch_size, : cols * patch_size]
            patches = cropped.reshape(-1, rows, patch_size, cols, patch_size).transpose(
                1, 3, 0, 2, 4
            )
            z = patches.reshape(rows * cols, -1) @ kernel + bias
            softplus = np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z)))
            activations = softplus.reshape(rows, cols, -1).transpose(2, 0, 1)
        return activations.transpose(1, 2, 0)


@dataclass(frozen=True)
class OnnxNetwork:
    """An ONNX backbone that uses the model's first input and output unless others are named.

    The input is a channels-first or channels-last image batch. The output is a feature map in
    the same layout, or one vector per image, which is treated as a 1x1 feature map.
    """

    content: bytes
    input_name: str | None = None
    output_name: str | None = None

    def feature_maps(self, images: Sequence[np.ndarray]) -> Sequence[np.ndarray]:
        session = _onnx_session(self.content)
        input_shapes = {node.name: node.shape for node in session.get_inputs()}
        input_name = self.input_name or next(iter(input_shapes))
        output_names = [self.output_name or session.get_outputs()[0].name]
        batch_dim, second_dim, *_ = input_shapes[input_name]
        channels_first = second_dim == len(images[0])

        is_fixed_batch = isinstance(batch_dim, int)
        batch_size = (
            batch_dim if is_fixed_batch else max(1, _VALUES_PER_BATCH // images[0].size)
        )
        outputs = []
        for batch in batched(images, batch_size):
            padded = (
                [*batch, *batch[:1] * (batch_size - len(batch))]
                if is_fixed_batch
                else batch
            )
            (results,) = session.run(
                output_names, {input_name: _as_batch(padded, channels_first)}
            )
            outputs.extend(results[: len(batch)])
        if outputs[0].ndim == 1:
            return [vector[None, None] for vector in outputs]
        return (
            [output.transpose(1, 2, 0) for output in outputs]
            if channels_first
            else outputs
        )


def _as_batch(images: Sequence[np.ndarray], channels_first: bool) -> np.ndarray:
    batch = np.array(images, np.float32)
    # Copying whole channels is several times faster than transposing pixel by pixel.
    return batch if channels_first else np.stack(list(batch.swapaxes(0, 1)), axis=-1)


@lru_cache(maxsize=2)
def _onnx_session(content: bytes):
    """Return a single-threaded session, cached per worker process; Spark provides parallelism."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    # Errors already propagate as exceptions; logging them too would flood the executor logs.
    options.log_severity_level = 4
    return onnxruntime.InferenceSession(content, options, ["CPUExecutionProvider"])
