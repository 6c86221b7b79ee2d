"""Tests for importing images in multiple formats from class folders into the media table."""

import numpy as np
import pytest

from tallyloom.cli import main
from tallyloom.media.decoding import decode_png, encode_png
from tallyloom.plans.media.datasets import (
    MEDIA_FILES_TABLE,
    import_pictures,
    load_image_folders,
)
from tests.media_samples import make_noise_image, png, make_face_image


@pytest.mark.parametrize("channels", [1, 2, 3, 4])
def test_png_round_trip_preserves_pixels(channels):
    pixels = make_noise_image(5, 7, channels)
    assert np.array_equal(decode_png(encode_png(pixels)), pixels)


def test_import_preserves_pixels_and_skips_already_imported_files(
    spark, tmp_path, store
):
    dataset_dir = tmp_path / "pictures" / "pets"
    source_images = {
        "cat/gray 100%.png": make_noise_image(4, 6, 1),
        "cat/a+b é.png": make_noise_image(4, 6, 3),
        "dog/clear.png": make_noise_image(4, 6, 4),
        "unsorted/skipped.png": make_face_image((20, 10, 60, 60, True)),
    }
    for path, pixels in source_images.items():
        (dataset_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (dataset_dir / path).write_bytes(png(pixels))
    # Deliberately add a file that cannot be decoded as an image.
    (dataset_dir / "dog/notes.txt").write_text("no picture")
    jvm = spark._jvm
    photo = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.File(f"{dataset_dir}/unsorted/skipped.png")
    )
    jvm.javax.imageio.ImageIO.write(
        photo, "jpg", jvm.java.io.File(f"{dataset_dir}/dog/photo.jpg")
    )

    import_pictures(str(dataset_dir.parent), "pets", ["cat", "absent"], store)
    main(["import-pictures", str(dataset_dir.parent), "pets", "cat,dog", store.root])

    files = {
        row.file_path.removeprefix("pets/"): row
        for row in store.read(MEDIA_FILES_TABLE).collect()
    }
    assert sorted((row.file_id, row.label) for row in files.values()) == list(
        enumerate(["cat", "cat", "dog", "dog", "dog"], 1)
    )
    assert files.pop("dog/notes.txt").file_bytes is None
    jpeg_pixels = decode_png(files.pop("dog/photo.jpg").file_bytes).astype(int)
    assert np.abs(jpeg_pixels - source_images["unsorted/skipped.png"]).mean() < 3
    for path, row in files.items():
        assert np.array_equal(decode_png(row.file_bytes), source_images[path])


def test_import_includes_special_filenames_and_corrupt_files(tmp_path, store):
    png_bytes = png(make_noise_image(4, 6))
    valid_files = dict.fromkeys(
        ["_a.png", ".b.png", "c 12:30.png", "_old/[d].png"], png_bytes
    )
    # Deliberately corrupt files: one is empty and the other is missing its IEND chunk.
    corrupt_files = {"empty.png": b"", "cut.png": png_bytes[:-12]}
    (tmp_path / "in" / "pets" / "cat" / "_old").mkdir(parents=True)
    for name, content in (valid_files | corrupt_files).items():
        (tmp_path / "in" / "pets" / "cat" / name).write_bytes(content)

    imported = import_pictures(
        f"{tmp_path}/in", "pets", ["cat", "dog"], store
    ).collect()
    actual = {
        row.file_path.removeprefix("pets/cat/"): row.file_bytes for row in imported
    }
    assert actual == valid_files | dict.fromkeys(corrupt_files)
    loaded = load_image_folders(
        f"{tmp_path}/in", "pets", ["dog", "cat"], store
    ).collect()
    assert sorted(row[:4] for row in loaded) == [
        (f"pets/cat/{filename}", "cat", 1, 6) for filename in sorted(valid_files)
    ]


def test_missing_class_folders_import_no_rows(tmp_path, store):
    assert import_pictures(str(tmp_path), "pets", ["cat"], store).isEmpty()
