"""Tests for PNG and WAV decoding: lossless round trips and deliberately corrupted files."""

import struct
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.media.decoding import decode_png, decode_rgb, decode_wav, png_size
from tallyloom.media.pixels import oriented_gradients
from tests import brute_force
from tests.media_samples import make_noise_image, png, png_chunk, wav


@settings(deadline=None, derandomize=True)
@given(
    st.integers(1, 9),
    st.integers(1, 9),
    st.integers(1, 4),
    st.lists(st.integers(0, 4), min_size=1),
)
def test_png_round_trips_with_any_filter_combination(height, width, channels, filters):
    pixels = make_noise_image(height, width, channels)
    content = png(pixels, filters)
    assert np.array_equal(decode_png(content), pixels)
    assert png_size(content) == (width, height)


def test_decode_rgb_matches_spark_image_source(spark, tmp_path):
    content = png(make_noise_image(23, 17), [4, 3, 2, 1, 0])
    (tmp_path / "picture.png").write_bytes(content)
    bgr_data = spark.read.format("image").load(str(tmp_path)).first().image.data
    assert decode_rgb(content)[..., ::-1].tobytes() == bytes(bgr_data)


def test_decode_rgb_expands_grayscale_and_drops_alpha():
    assert decode_rgb(png([[[7, 0]]])).tolist() == [[[7, 7, 7]]]
    assert decode_rgb(png([[[1, 2, 3, 0]]])).tolist() == [[[1, 2, 3]]]


@pytest.mark.parametrize(
    ("content", "decode"),
    [(png(make_noise_image(4, 5)), decode_png), (wav([1, 2, 3]), decode_wav)],
)
def test_truncated_or_null_content_decodes_to_none(content, decode):
    assert decode(content) is not None
    assert all(decode(content[:length]) is None for length in range(len(content)))
    assert decode(None) is None


def test_corrupted_png_is_rejected_and_corrupted_wav_does_not_raise():
    def flip_each_byte(content):
        return (
            content[:n] + bytes([content[n] ^ 0xFF]) + content[n + 1 :]
            for n in range(len(content))
        )

    assert all(
        decode_png(content) is None
        for content in flip_each_byte(png(make_noise_image(4, 5)))
    )
    assert all(
        clip is None or clip.samples.size
        for clip in map(decode_wav, flip_each_byte(wav([1, 2, 3])))
    )


@pytest.mark.parametrize(
    ("width", "data"),
    [
        (1, zlib.compress(b"\0")),
        (1, zlib.compress(bytes(10**6))),
        (1, zlib.compress(b"\5\0")),
        (1, zlib.compress(b"\0\0")[:-2]),
        (0, zlib.compress(b"\0")),
        (2**32 - 1, zlib.compress(b"\0\0")),
    ],
    ids=["short", "long", "unknown filter", "cut stream", "no width", "huge"],
)
def test_decode_png_rejects_invalid_dimensions_or_pixel_data(width, data):
    header = png_chunk(b"IHDR", struct.pack(">IIBBBBB", width, 1, 8, 0, 0, 0, 0))
    content = (
        png([[0]])[:8] + header + png_chunk(b"IDAT", data) + png_chunk(b"IEND", b"")
    )
    assert decode_png(content) is None


def test_orientation_bins_match_brute_force_for_all_integer_gradients():
    gradients = np.array(list(product(range(-255, 256), repeat=2)))
    patches = np.zeros((3, 3 * len(gradients), 1))
    patches[1, 2::3, 0], patches[2, 1::3, 0] = gradients.T
    bins = oriented_gradients(patches, 8)[1][1, 1::3]
    assert bins.tolist() == [
        brute_force.orientation_bin(*pair) for pair in gradients.tolist()
    ]
