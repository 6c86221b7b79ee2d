"""Face detection, cropping and scoring for batch or streaming DataFrames of images.

A detector is any function from RGB pixels to ``(x, y, w, h)`` boxes. Each transform reads the
binary column ``image`` and adds ``faces``: an array ordered left to right, or null if decoding
fails. Detection and per-face processing run in a single pass, so each image is decoded once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.media.batches import map_batches, map_decoded
from tallyloom.media.decoding import ImageDecoder, decode_rgb
from tallyloom.media.models import ImageModel, OnnxModel, predict

Box = tuple[int, int, int, int]
Detector = Callable[[np.ndarray], Iterable[Box]]

BOX_TYPE = "struct<x: int, y: int, w: int, h: int>"
# ITU-R BT.601 luma weights for RGB-to-grayscale conversion.
GRAY_WEIGHTS = (0.299, 0.587, 0.114)


def warm_regions(pixels: np.ndarray, margin: int = 30) -> list[Box]:
    """Detect warm-coloured regions, as a training-free baseline for plain backgrounds.

    A pixel is warm if its red channel exceeds its blue channel by more than ``margin``. Returns
    one bounding box around the warm pixels in each run of adjacent columns that contain any.
    """
    warm_mask = pixels[..., 0].astype(np.int16) - pixels[..., 2] > margin
    boxes = []
    run_bounds = np.flatnonzero(
        np.diff(warm_mask.any(axis=0), prepend=False, append=False)
    )
    for left, right in run_bounds.reshape(-1, 2):
        rows = np.flatnonzero(warm_mask[:, left:right].any(axis=1))
        boxes.append((left, rows[0], right - left, rows[-1] - rows[0] + 1))
    return boxes


def network_detector(model: OnnxModel) -> Detector:
    """Create a detector from an ONNX model that maps a single-image RGB batch in 0..1 to boxes."""
    return lambda pixels: model(np.divide(pixels[None], 255, dtype=np.float32))


@dataclass(frozen=True)
class FaceFinder:
    """A face detector with minimum-size filtering and box padding.

    Boxes with a width or height below ``min_size`` are dropped. The rest are padded on each side by
    ``padding_pct`` percent of their shorter side, rounded down, and clipped to the image bounds.
    """

    detector: Detector
    min_size: int = 50
    padding_pct: int = 10
    decode: ImageDecoder = decode_rgb

    def __call__(self, pixels: np.ndarray) -> list[tuple[Box, np.ndarray]]:
        """Return the padded bounding box and crop of each face."""
        faces = []
        for x, y, w, h in sorted(tuple(map(int, box)) for box in self.detector(pixels)):
            if min(w, h) >= self.min_size:
                padding = min(w, h) * self.padding_pct // 100
                left = max(x - padding, 0)
                top = max(y - padding, 0)
                crop = pixels[
                    top : max(y + h + padding, 0), left : max(x + w + padding, 0)
                ]
                if crop.size:
                    faces.append(((left, top, crop.shape[1], crop.shape[0]), crop))
        return faces


def with_face_boxes(
    df: DataFrame, finder: FaceFinder, keep_image: bool = False
) -> DataFrame:
    """Add ``faces`` with the bounding ``box`` of each face."""

    def extract_boxes(pixels: np.ndarray) -> list[list[tuple]]:
        return [[(box,) for box, _ in finder(pixels)]]

    output_schema = f"faces array<struct<box: {BOX_TYPE}>>"
    return map_decoded(
        df, "image", finder.decode, extract_boxes, output_schema, keep_image
    )


def with_face_crops(df: DataFrame, finder: FaceFinder) -> DataFrame:
    """Add ``faces`` with each face's ``box``, ``crop`` (row-major RGB bytes) and ``mean_gray``."""

    def build_face_record(box: Box, crop: np.ndarray) -> tuple:
        return box, crop.tobytes(), float(crop.mean(axis=0).mean(axis=0) @ GRAY_WEIGHTS)

    def extract_crops(pixels: np.ndarray) -> list[list[tuple]]:
        return [[build_face_record(*detection) for detection in finder(pixels)]]

    output_schema = (
        f"faces array<struct<box: {BOX_TYPE}, crop: binary, mean_gray: double>>"
    )
    return map_decoded(df, "image", finder.decode, extract_crops, output_schema)


def with_face_scores(
    df: DataFrame,
    finder: FaceFinder,
    model: ImageModel | None,
    keep_image: bool = False,
) -> DataFrame:
    """Add ``faces`` with each face's ``box`` and ``probability``; empty if ``model`` is ``None``.

    Faces from consecutive images are scored together to fill the inference batches.
    """

    def detect_faces(content: bytes | None) -> list[tuple[Box, np.ndarray]] | None:
        pixels = finder.decode(content)
        if pixels is None:
            return None
        return [] if model is None else finder(pixels)

    def score_batch(contents: list[bytes | None]) -> list[list | None]:
        detections = [detect_faces(content) for content in contents]
        scores = iter(
            predict(model, [crop for faces in detections for _, crop in faces or []])
        )
        return [
            None if faces is None else [[(box, next(scores)) for box, _ in faces]]
            for faces in detections
        ]

    output_schema = f"faces array<struct<box: {BOX_TYPE}, probability: double>>"
    return map_batches(df, ["image"], score_batch, output_schema, keep_image)
