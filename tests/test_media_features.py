"""Tests for media loading and feature extraction against reference implementations."""

import csv
import logging

import numpy as np
import pytest

from tallyloom.media.audio import with_mfcc
from tallyloom.media.decoding import decode_png, decode_rgb, decode_wav
from tallyloom.media.images import unpack_tensor
from tallyloom.plans.media import datasets, queries
from tests import brute_force
from tests.comparison import assert_same_rows, fetch_rows, collect_rows
from tests.media_samples import make_sine_wave, wav
from tests.odd_tables import ROWS

MEDIA_ROWS = ROWS["media_files"]


@pytest.fixture(params=["odd_dir", "tiny_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def readable(data_dir, decode, *dataset_names):
    files = fetch_rows(data_dir, "SELECT file_id, dataset, file_bytes FROM media_files")
    return {
        file_id: content
        for file_id, dataset, content in files
        if dataset in dataset_names and decode(content) is not None
    }


def test_color_histograms(spark, data_dir):
    images = readable(data_dir, decode_png, "pets", "uploads")
    expected = {
        file_id: brute_force.histogram(brute_force.make_thumbnail(png))
        for file_id, png in images.items()
    }
    assert dict(collect_rows(queries.color_histograms(spark, data_dir))) == expected


def test_hog_features(spark, data_dir):
    images = readable(data_dir, decode_png, "pets", "uploads")
    actual = dict(collect_rows(queries.hog_features(spark, data_dir)))
    assert actual.keys() == images.keys()
    for file_id, content in images.items():
        assert actual[file_id] == pytest.approx(
            brute_force.hog(brute_force.make_thumbnail(content)), abs=1e-12
        )


def test_mfcc_features(spark, data_dir):
    clips = readable(data_dir, decode_wav, "speech")
    actual = {
        row[0]: row[1:]
        for row in collect_rows(queries.audio_mfcc_features(spark, data_dir))
    }
    assert actual.keys() == clips.keys()
    for file_id, content in clips.items():
        frame_count, coefficients = brute_force.mfcc(*decode_wav(content))
        assert actual[file_id] == (frame_count, pytest.approx(coefficients, abs=1e-8))


def test_mfcc_does_not_truncate_long_clips(spark):
    content = wav(np.r_[np.zeros(600_000), make_sine_wave(3000)])
    row = with_mfcc(spark.createDataFrame([(content,)], "file_bytes binary")).first()
    frame_count, coefficients = brute_force.mfcc(*decode_wav(content))
    assert (row.frame_count, row.mfcc) == (
        frame_count,
        pytest.approx(coefficients, abs=1e-8),
    )


def test_digit_tensors_include_only_square_grayscale_images(spark, odd_dir):
    actual = sorted(collect_rows(queries.digit_tensors(spark, odd_dir)))
    assert [(row[0], row[1]) for row in actual] == [(1, 7), (2, None), (3, 0)]
    assert actual[0][2] == (decode_png(MEDIA_ROWS[0][-1]).ravel() / 255).tolist()
    assert [actual[0][3], actual[1][3]] == [[0] * 7 + [1, 0, 0], None]


@pytest.fixture
def media_root(tmp_path):
    root = tmp_path / "media root+%41"
    for _, _, path, _, _, content in MEDIA_ROWS:
        if content is not None:
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_bytes(content)
    return root


def test_class_folders_load_as_labelled_tensors(media_root, store, caplog):
    with caplog.at_level(logging.INFO, "tallyloom"):
        loaded = datasets.load_image_folders(
            str(media_root), "masks", datasets.MASK_CLASSES, store
        ).collect()
    assert "loaded 3 pictures, skipped 1" in caplog.text
    content_by_path = {row[2]: row[-1] for row in MEDIA_ROWS}
    assert sorted(row.class_index for row in loaded) == [0, 0, 1]
    for row in loaded:
        pixels = decode_rgb(content_by_path[row.file_path])
        tensor = brute_force.resize_nearest(pixels, 128) / 255
        assert (row.class_name, row.height, row.width) == (
            row.file_path.split("/")[1],
            *pixels.shape[:2],
        )
        assert np.array_equal(unpack_tensor(row.tensor), tensor)
        assert [row.mean_red, row.mean_green, row.mean_blue] == pytest.approx(
            tensor.mean(axis=(0, 1))
        )


def test_missing_class_folders_load_no_tensors(tmp_path, store):
    assert datasets.load_image_folders(
        str(tmp_path), "masks", datasets.MASK_CLASSES, store
    ).isEmpty()


def test_every_manifest_row_gets_a_status(media_root, tmp_path, store):
    unreadable = ("unreadable", None, None, None, None)
    missing = ("missing", None, None, None, None)
    expected = [
        ('speech/a b+c,"d".wav', "Positive", "ok", 22050, 1, 4000, 4000 / 22050),
        ("speech/2.wav", " odd, ", "ok", 44100, 2, 4000, 4000 / 44100),
        *[(f"speech/{n}.wav", "Neutral", *unreadable) for n in (4, 5, 6, 8)],
        ("speech/7.wav", "", *missing),
        ("speech", "a folder", *missing),
        ("../manifest.csv", "outside the root", *missing),
    ]
    with open(tmp_path / "manifest.csv", "w", newline="") as manifest:
        csv.writer(manifest, quoting=csv.QUOTE_ALL).writerows(
            [("Filename", "Class"), *(row[:2] for row in expected)]
        )
    status_df = datasets.load_clip_manifest(
        f"{tmp_path}/manifest.csv", str(media_root), store
    )
    assert_same_rows(collect_rows(status_df), expected)
    stored_df = (
        store.read("clips")
        .dropna(subset="file_bytes")
        .select("file_path", "file_bytes")
    )
    assert dict(collect_rows(stored_df)) == {
        row[0]: (media_root / row[0]).read_bytes() for row in expected[:2]
    }
