"""Synthetic images and reference implementations for testing the image jobs."""

from __future__ import annotations

import math
import struct
import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from sorthouse.imaging.networks import PatchLayer, PatchNetwork

# Adam7 pass number for each pixel in an 8x8 tile of an interlaced PNG.
ADAM7_PASSES = ["16462646", "77777777", "56565656", "77777777"] * 2
ADAM7_PASSES[4] = "36463646"


def encode_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        len(data).to_bytes(4)
        + chunk_type
        + data
        + zlib.crc32(chunk_type + data).to_bytes(4)
    )


def make_solid_png(width: int, height: int, grey: int) -> bytes:
    """Build a solid greyscale PNG, which is cheap to generate at any size."""
    header = encode_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    )
    pixels = encode_png_chunk(
        b"IDAT", zlib.compress(bytes([0] + [grey] * width) * height, 1)
    )
    return b"\x89PNG\r\n\x1a\n" + header + pixels + encode_png_chunk(b"IEND", b"")


def encode_png(samples, colour=2, depth=8, palette=None, interlaced=False) -> bytes:
    """Encode samples (y, x, channel) as a PNG, cycling through the five row filters."""
    height, width, channels = samples.shape
    passes = [list(samples)]
    if interlaced:
        tiles = np.array([list(row * width) for row in ADAM7_PASSES])
        passes = [
            [row[tiles[y % 8, :width] == n] for y, row in enumerate(samples)]
            for n in "1234567"
        ]
    bytes_per_pixel = max(depth * channels // 8, 1)
    compressed = zlib.compress(
        b"".join(_apply_row_filters(rows, depth, bytes_per_pixel) for rows in passes)
    )
    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlaced)
    chunks = [
        encode_png_chunk(b"IHDR", header),
        encode_png_chunk(b"PLTE", palette) if palette else b"",
    ]
    chunks += [
        encode_png_chunk(b"IDAT", compressed[:5]),
        encode_png_chunk(b"IDAT", compressed[5:]),
        encode_png_chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)


def _apply_row_filters(rows, depth: int, bytes_per_pixel: int) -> bytes:
    result, prev_line = bytearray(), None
    for y, row in enumerate(row for row in rows if row.size):
        bits = row.reshape(-1, 1).astype(int) >> np.arange(depth)[::-1] & 1
        line = [0] * bytes_per_pixel + np.packbits(bits).tolist()
        prev_line = prev_line or [0] * len(line)
        filter_type = (y + 4) % 5
        result.append(filter_type)
        for value, left, up, upper_left in zip(
            line[bytes_per_pixel:], line, prev_line[bytes_per_pixel:], prev_line
        ):
            paeth = min(
                (left, up, upper_left),
                key=lambda candidate: abs(left + up - upper_left - candidate),
            )
            result.append(
                (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
        prev_line = line
    return bytes(result)


def encode_jpeg(
    spark: SparkSession, png: bytes, progressive=False, restart_interval=0
) -> bytes:
    """Convert a PNG to JPEG using Java ImageIO."""
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio
    image = imageio.ImageIO.read(java.io.ByteArrayInputStream(png))
    writer = imageio.ImageIO.getImageWritersByFormatName("jpeg").next()
    options = writer.getDefaultWriteParam()
    options.setProgressiveMode(int(progressive))
    metadata = writer.getDefaultImageMetadata(
        imageio.ImageTypeSpecifier(image), options
    )
    if restart_interval:
        tree = metadata.getAsTree("javax_imageio_jpeg_image_1.0")
        dri_node = imageio.metadata.IIOMetadataNode("dri")
        dri_node.setAttribute("interval", str(restart_interval))
        tree.getLastChild().insertBefore(dri_node, tree.getLastChild().getFirstChild())
        metadata.setFromTree("javax_imageio_jpeg_image_1.0", tree)
    buffer = java.io.ByteArrayOutputStream()
    stream = imageio.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, metadata), options)
    stream.close()
    return buffer.toByteArray()


def decode_with_spark(
    spark: SparkSession, contents: list[bytes], directory: Path
) -> list:
    """Decode each file to RGB (y, x, channel) with Spark's image source, or None on failure."""
    write_file_tree(
        directory, {str(index): content for index, content in enumerate(contents)}
    )
    decoded = [None] * len(contents)
    for (image,) in (
        spark.read.format("image").load(str(directory)).coalesce(4).collect()
    ):
        if image.height > 0:
            values = np.frombuffer(image.data, np.uint8).reshape(
                image.height, image.width, -1
            )
            channel_order = [0, 0, 0] if image.nChannels == 1 else [2, 1, 0]
            decoded[int(image.origin.rsplit("/", 1)[1])] = values[
                ..., channel_order
            ].astype(float)
    return decoded


def write_file_tree(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def sample(pixels: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sample pixels (y, x, channel) with bilinear interpolation and symmetric padding."""

    def reflect_index(index, size):
        return np.array([*range(size), *reversed(range(size))])[
            index.astype(int) % (2 * size)
        ]

    total = 0
    for row in (np.floor(y), np.floor(y) + 1):
        for col in (np.floor(x), np.floor(x) + 1):
            weight = (1 - abs(y - row)) * (1 - abs(x - col))
            values = pixels[
                reflect_index(row, pixels.shape[0]), reflect_index(col, pixels.shape[1])
            ]
            total = total + weight[..., None] * values
    return total


def resized(pixels: np.ndarray, size: int = 224) -> np.ndarray:
    y, x = (
        ((np.arange(size) + 0.5) * n / size - 0.5).clip(0, n - 1)
        for n in pixels.shape[:2]
    )
    return sample(pixels, *np.meshgrid(x, y))


def resized_bicubic(pixels: np.ndarray, size: int = 224) -> np.ndarray:
    for _ in range(2):
        scale = pixels.shape[1] / size
        centres = (np.arange(size)[:, None] + 0.5) * scale
        d = abs(np.arange(pixels.shape[1]) + 0.5 - centres) / max(scale, 1)
        inner_weights = 1.5 * d**3 - 2.5 * d**2 + 1
        outer_weights = -0.5 * d**3 + 2.5 * d**2 - 4 * d + 2
        weights = np.select([d < 1, d < 2], [inner_weights, outer_weights])
        resampled = np.einsum(
            "ox,yxc->oyc", weights / weights.sum(axis=1, keepdims=True), pixels
        )
        pixels = np.floor(resampled + 0.5).clip(0, 255)
    return pixels


def augmented(pixels, flipped=False, angle=0.0, zoom=1.0, contrast=1.0) -> np.ndarray:
    centre = (np.array(pixels.shape[:2]) - 1) / 2
    dy, dx = np.indices(pixels.shape[:2]) - centre[:, None, None]
    cos = math.cos(math.radians(angle))
    sin = math.sin(math.radians(angle))
    pixels = pixels[:, ::-1] if flipped else pixels
    pixels = sample(
        pixels, centre[1] + dx * cos - dy * sin, centre[0] + dx * sin + dy * cos
    )
    pixels = sample(pixels, centre[1] + zoom * dx, centre[0] + zoom * dy)
    means = pixels.mean(axis=(0, 1))
    return ((pixels - means) * contrast + means).clip(0, 255)


def feature_map(values: np.ndarray, network: PatchNetwork) -> np.ndarray:
    for patch_size, weights, bias in network.layers:
        offsets = range(0, len(values), patch_size)
        patches = [
            [values[y : y + patch_size, x : x + patch_size].ravel() for x in offsets]
            for y in offsets
        ]
        values = np.logaddexp(0, np.array(patches) @ weights.T + bias)
    return values


def make_small_network() -> PatchNetwork:
    rng = np.random.default_rng(0)
    first = PatchLayer(
        4, np.float32(rng.normal(0, 0.002, (6, 48))), np.zeros(6, np.float32)
    )
    second = PatchLayer(
        2, np.float32(rng.normal(0, 0.3, (5, 24))), np.ones(5, np.float32)
    )
    return PatchNetwork([first, second])


def make_coloured_dataset() -> dict[str, bytes]:
    """Generate noisy images with one colour per class, plus corrupt and misplaced files."""
    rng = np.random.default_rng(0)

    def make_image(*colour: int) -> bytes:
        return encode_png(rng.integers(0, 50, (6, 5, 3)) + colour)

    colours = {"Leek": (20, 180, 20), "Red Bean": (180, 20, 20), "plum": (90, 20, 160)}
    files = {
        f"{split}/{label}/{index}.png": make_image(*colour)
        for split, count in [("train", 20), ("validation", 4), ("test", 6)]
        for label, colour in colours.items()
        for index in range(count)
    }
    return files | {
        "train/Absent/empty.png": b"",
        "train/Leek/cut off.png": make_image(0, 0, 0)[:-20],
        "train/Leek/more/_DSC 1+2%20.JPG": make_image(*colours["Leek"]),
        "train/Leek/notes.txt": make_image(0, 0, 0),
        "train/loose.png": make_image(0, 0, 0),
        "test/Leek/misfiled.png": make_image(*colours["plum"]),
        "test/Stranger/0.png": make_image(0, 0, 0),
    }
