"""Tests for image decoding and geometric transforms."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sorthouse import limits
from sorthouse.imaging import geometry
from sorthouse.operators import pictures
from tests import picture_support as plain
from tests.picture_support import (
    decode_with_spark,
    encode_jpeg,
    encode_png,
    make_solid_png,
)
from tests.support import collect_rows_by_key, collect_rows, table

RNG = np.random.default_rng(0)
SIDE_LENGTHS = st.integers(1, 70)
HYPOTHESIS_SETTINGS = settings(
    max_examples=40, deadline=None, database=None, derandomize=True
)
PNG_FORMATS = [(0, 1, 8), (2, 3, 8), (3, 1, 8), (4, 2, 8), (6, 4, 8)]
PNG_FORMATS += [(0, 1, 1), (0, 1, 4), (3, 1, 2), (2, 3, 16)]


def to_channels_last(image):
    return image.transpose(1, 2, 0)


def make_photos_df(spark, contents):
    return table(
        spark,
        "camera_photos",
        [(i, None, content) for i, content in enumerate(contents)],
    )


def decoded(spark, contents):
    """Decode each file to an RGB array (height, width, channel), or None if decoding fails."""
    decoded_df = pictures.map_images(
        make_photos_df(spark, contents), [], pictures.TENSOR
    )
    rows = collect_rows_by_key(decoded_df, "photo_id")
    tensors = (rows[photo_id]["tensor"] for photo_id in range(len(rows)))
    return [
        t and np.reshape(t["pixels"], (t["height"], t["width"], 3)) for t in tensors
    ]


@pytest.mark.parametrize(("colour", "channels", "depth"), PNG_FORMATS)
def test_png_decoding_matches_source_samples(spark, colour, channels, depth):
    palette = RNG.integers(0, 256, (min(2**depth, 256), 3), dtype=np.uint8)
    cases = [
        (RNG.integers(0, 2**depth, (*size, channels)), interlaced)
        for size in [(1, 1), (1, 9), (9, 1), (13, 11)]
        for interlaced in (False, True)
    ]
    palette_bytes = colour == 3 and palette.tobytes()
    contents = [
        encode_png(samples, colour, depth, palette_bytes, interlaced)
        for samples, interlaced in cases
    ]
    for (samples, _), actual in zip(cases, decoded(spark, contents), strict=True):
        if colour == 3:
            expected = palette[samples[..., 0]]
        else:
            scaled = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
            expected = scaled[..., [0, 1, 2] if channels > 2 else [0, 0, 0]]
        assert np.array_equal(actual, expected)


def make_textured_png(height, width, channels):
    y, x, channel = np.indices((height, width, channels))
    waves = 110 + 90 * np.sin(x / 5 + channel) * np.cos(y / 7)
    samples = waves.astype(int) + RNG.integers(0, 40, y.shape)
    return encode_png(samples, 2 if channels == 3 else 0)


def test_jpeg_decoding_matches_spark_image_source(spark, tmp_path):
    contents = [
        encode_jpeg(spark, make_textured_png(*shape), progressive, restart_interval)
        for shape in [(48, 64, 3), (37, 21, 3), (1, 1, 3), (30, 17, 1)]
        for progressive in (False, True)
        for restart_interval in (0, 2)
    ]
    assert any(
        b"\xff\xc2" in content and b"\xff\xd1" in content for content in contents
    )
    expected = decode_with_spark(spark, contents, tmp_path)
    assert all(map(np.array_equal, decoded(spark, contents), expected))


@pytest.fixture(scope="module", params=["png", "jpeg", "progressive jpeg"])
def content(request, spark):
    png = make_textured_png(10, 12, 3)
    return (
        png
        if request.param == "png"
        else encode_jpeg(spark, png, request.param != "jpeg")
    )


def test_file_truncated_at_any_offset_is_undecodable(spark, content):
    prefixes = [content[:end] for end in range(len(content))]
    *truncated, padded = decoded(spark, [*prefixes, content + b"trailing bytes"])
    assert all(image is None for image in truncated) and padded.shape == (10, 12, 3)
    sizes = collect_rows_by_key(
        pictures.size_histogram(make_photos_df(spark, prefixes)), "width", "height"
    )
    assert sizes.keys() == {(None, None), (12, 10)}


@pytest.mark.parametrize("progressive", [False, True])
def test_truncated_jpeg_with_end_marker_is_undecodable(spark, progressive):
    # These files are corrupted on purpose.
    content = encode_jpeg(spark, make_textured_png(40, 40, 3), progressive)
    scan_start = content.index(b"\xff\xda")
    offsets = [scan_start, scan_start + 14, scan_start + 20, len(content) - 12]
    assert decoded(spark, [content[:end] + b"\xff\xd9" for end in offsets]) == [
        None
    ] * len(offsets)


def test_icc_profile_is_ignored_but_preserved_in_file_bytes(spark):
    # Insert a dummy ICC profile.
    content = encode_jpeg(spark, make_textured_png(16, 16, 3))
    with_profile = (
        content[:20] + b"\xff\xe2\x00\x14ICC_PROFILE\x00\x01\x01junk" + content[20:]
    )
    assert np.array_equal(*decoded(spark, [content, with_profile]))
    photos_df = (
        make_photos_df(spark, [with_profile])
        .repartition(2)
        .selectExpr("*", "file_bytes AS kept")
    )
    assert (
        pictures.map_images(photos_df, [], pictures.SUMMARY).first().kept
        == with_profile
    )


def test_corrupt_files_do_not_raise(spark, content):
    # Deliberately corrupt one byte at a time.
    corrupt_files = [
        content[:offset] + bytes([value]) + content[offset + 1 :]
        for offset in range(len(content))
        for value in (0, 1, 0x10, 0xFF)
    ]
    sizes_df = pictures.map_images(
        make_photos_df(spark, corrupt_files), [], pictures.SIZE_ONLY
    )
    assert {row["problem"] for row in collect_rows(sizes_df)} <= {None, "undecodable"}


def test_full_size_photos_decode_unless_truncated(spark, large_data):
    contents = pq.read_table(f"{large_data}/field_photos.parquet")[
        "file_bytes"
    ].to_pylist()
    sizes_df = pictures.map_images(
        make_photos_df(spark, contents), [], pictures.SIZE_ONLY
    )
    for row in collect_rows(sizes_df):
        content = contents[row["photo_id"]]
        assert (row["problem"] is None) == (
            b"\xff\xda" in content and content[-2:] == b"\xff\xd9"
        )


def test_large_image_is_accepted_unless_pixel_limit_is_set(spark, set_limit):
    photos_df = make_photos_df(spark, [make_solid_png(12_000, 9_000, grey=51)])
    (row,) = collect_rows(
        pictures.map_images(photos_df, [pictures.resize(8)], pictures.SUMMARY)
    )
    assert (row["width"], row["height"]) == (12_000, 9_000)
    assert row["channel_means"] == pytest.approx([51] * 3)

    set_limit(limits.PIXELS, 100_000_000)
    rejected_df = pictures.map_images(photos_df, [], pictures.SIZE_ONLY)
    assert rejected_df.first().problem == "too_large"
    with pytest.raises(Exception, match="too_large"):
        pictures.filter_decodable(rejected_df).count()


@HYPOTHESIS_SETTINGS
@given(SIDE_LENGTHS, SIDE_LENGTHS, SIDE_LENGTHS)
def test_resize_matches_reference(height, width, size):
    image = np.float32(RNG.integers(0, 256, (3, height, width)))
    bilinear = to_channels_last(geometry.resize(image, size, "bilinear"))
    assert np.abs(bilinear - plain.resized(to_channels_last(image), size)).max() < 1e-3
    bicubic = to_channels_last(geometry.resize(image, size, "bicubic"))
    assert (
        np.abs(bicubic - plain.resized_bicubic(to_channels_last(image), size)).max()
        <= 2
    )


@HYPOTHESIS_SETTINGS
@given(
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    st.booleans(),
    st.floats(-180, 180),
    st.floats(0.3, 4),
    st.floats(0.5, 2),
)
def test_augmentation_matches_reference(height, width, flipped, angle, zoom, contrast):
    image = np.float32(RNG.integers(0, 256, (3, height, width)))
    image.flags.writeable = False
    transformed = geometry.zoom(
        geometry.rotate(geometry.flip(image, flipped), angle), zoom
    )
    expected = plain.augmented(to_channels_last(image), flipped, angle, zoom, contrast)
    assert (
        np.abs(
            to_channels_last(geometry.adjust_contrast(transformed, contrast)) - expected
        ).max()
        < 0.02
    )
