"""Tensors and features for DataFrames of images. Undecodable files get null outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.media.batches import map_batches, map_decoded
from tallyloom.media.decoding import ImageDecoder, decode_png, decode_rgb
from tallyloom.media.pixels import color_histogram, hog, resize_bilinear, resize_nearest

DESCRIPTOR_SIZE = 64
TENSOR_SIZE = 128

_DESCRIPTORS = {
    "hog": (hog, "array<double>"),
    "histogram": (color_histogram, "array<int>"),
}


def with_descriptors(
    df: DataFrame,
    names: Sequence[str] = ("hog", "histogram"),
    decode: ImageDecoder = decode_rgb,
) -> DataFrame:
    """Replace ``file_bytes`` with ``hog`` (1,568 values), ``histogram`` (96) or both."""

    def extract_descriptors(pixels: np.ndarray) -> list[np.ndarray]:
        thumbnail = np.floor(resize_bilinear(pixels, DESCRIPTOR_SIZE) + 0.5)
        return [_DESCRIPTORS[name][0](thumbnail) for name in names]

    output_schema = ", ".join(f"{name} {_DESCRIPTORS[name][1]}" for name in names)
    return map_decoded(df, "file_bytes", decode, extract_descriptors, output_schema)


def with_gray_pixels(df: DataFrame, size: int) -> DataFrame:
    """Replace ``file_bytes`` with row-major ``pixels`` in 0..1 for size x size grayscale PNGs."""

    def normalize_pixels(pixels: np.ndarray) -> list[np.ndarray] | None:
        return [pixels.ravel() / 255] if pixels.shape == (size, size, 1) else None

    return map_decoded(
        df, "file_bytes", decode_png, normalize_pixels, "pixels array<double>"
    )


def with_tensors(
    df: DataFrame, size: int = TENSOR_SIZE, decode: ImageDecoder = decode_rgb
) -> DataFrame:
    """Replace ``file_bytes`` with the original size, a square RGB ``tensor`` and its channel means.

    Nearest-neighbour resizing lets the tensor be stored losslessly as uint8, using one eighth
    of the space of doubles. Use ``unpack_tensor`` to get values in 0..1.
    """

    def extract_tensor(pixels: np.ndarray) -> tuple:
        tensor = resize_nearest(pixels, size)
        means = tensor.sum(axis=0, dtype=np.int64).sum(axis=0) / (255 * size * size)
        return pixels.shape[1], pixels.shape[0], *means, tensor.tobytes()

    output_schema = """
        width int, height int, mean_red double, mean_green double, mean_blue double,
        tensor binary"""
    return map_decoded(df, "file_bytes", decode, extract_tensor, output_schema)


def with_embeddings(
    df: DataFrame,
    model: Callable[[np.ndarray], np.ndarray],
    decode: ImageDecoder = decode_rgb,
) -> DataFrame:
    """Replace ``file_bytes`` with a frozen model's embedding ``vector`` for the image tensor."""

    def embed_batch(contents: list[bytes | None]) -> list[tuple[np.ndarray] | None]:
        images = [decode(content) for content in contents]
        tensors = [
            resize_nearest(image, TENSOR_SIZE) for image in images if image is not None
        ]
        vectors = iter(
            np.asarray(model(np.stack(tensors) / 255), np.float64) if tensors else ()
        )
        return [None if image is None else (next(vectors).ravel(),) for image in images]

    return map_batches(
        df, ["file_bytes"], embed_batch, "vector array<double>", batch_rows=16
    )


def unpack_tensor(tensor: bytes, size: int = TENSOR_SIZE) -> np.ndarray:
    """Deserialize a tensor to a size x size x 3 array of doubles in 0..1."""
    return np.frombuffer(tensor, np.uint8).reshape(size, size, 3) / 255
