"""Naive per-pixel and per-sample reference implementations of the media computations."""

import base64
import binascii
import math
from fractions import Fraction
from itertools import groupby, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.media.decoding import decode_rgb


def resize_bilinear(pixels, size):
    def iter_neighbours(length):
        for i in range(size):
            coord = min(
                max(Fraction(2 * i + 1, 2) * length / size - Fraction(1, 2), 0),
                length - 1,
            )
            yield int(coord), min(int(coord) + 1, length - 1), float(coord - int(coord))

    values = pixels.astype(float)
    rows = np.array(
        [
            values[a] * (1 - w) + values[b] * w
            for a, b, w in iter_neighbours(len(values))
        ]
    )
    columns = [
        rows[:, a] * (1 - w) + rows[:, b] * w
        for a, b, w in iter_neighbours(rows.shape[1])
    ]
    return np.stack(columns, axis=1)


def resize_nearest(pixels, size):
    rows, columns = (
        [int((i + 0.5) * length / size) for i in range(size)]
        for length in pixels.shape[:2]
    )
    return pixels[np.ix_(rows, columns)]


def make_thumbnail(image_bytes):
    return np.floor(resize_bilinear(decode_rgb(image_bytes), 64) + 0.5).astype(int)


def histogram(pixels):
    return [int((pixels[..., c] // 8 == k).sum()) for c in range(3) for k in range(32)]


def orientation_bin(gx, gy):
    """Return a gradient's orientation bin, handling edges at multiples of 45 degrees exactly."""
    if gx == 0 or gy == 0 or abs(gx) == abs(gy):
        return 0 if gy == 0 else 4 if gx == 0 else 2 if gx == gy else 6
    return int(math.atan(gy / gx) % math.pi / (math.pi / 8))


def hog(pixels):
    values = pixels.tolist()
    cells = np.zeros((8, 8, 8))
    for y, x in product(range(64), repeat=2):
        gradients = [
            (
                values[y][x + 1][c] - values[y][x - 1][c] if 0 < x < 63 else 0,
                values[y + 1][x][c] - values[y - 1][x][c] if 0 < y < 63 else 0,
            )
            for c in range(3)
        ]
        gx, gy = max(gradients, key=lambda g: g[0] ** 2 + g[1] ** 2)
        cells[y // 8, x // 8, orientation_bin(gx, gy)] += math.hypot(gx, gy) / (
            255 * 64
        )
    features = []
    for row, column in product(range(7), repeat=2):
        block = cells[row : row + 2, column : column + 2].ravel()
        block = np.minimum(block / math.sqrt(block @ block + 1e-10), 0.2)
        features += list(block / math.sqrt(block @ block + 1e-10))
    return features


def mfcc(samples, sample_rate):
    mono = [sum(map(int, frame)) / len(frame) / 32768 for frame in samples]
    signal = []
    for i in range(math.ceil(Fraction(len(mono) * 22050, sample_rate))):
        idx, rem = divmod(i * sample_rate, 22050)
        signal.append(
            mono[idx] + (mono[min(idx + 1, len(mono) - 1)] - mono[idx]) * rem / 22050
        )
    signal = np.array([0] * 1024 + signal + [0] * 1024)
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(2048) / 2048)
    frame_starts = range(0, len(signal) - 2047, 512)
    power_spectra = np.array(
        [
            abs(np.fft.fft(signal[s : s + 2048] * window)[:1025]) ** 2
            for s in frame_starts
        ]
    )

    max_mel = 15 + 27 * math.log(11.025) / math.log(6.4)
    mels = [max_mel * n / 129 for n in range(130)]
    band_edges = [
        200 * m / 3 if m < 15 else 1000 * 6.4 ** ((m - 15) / 27) for m in mels
    ]
    fft_freqs = np.arange(1025) * 22050 / 2048
    mel_filters = [
        np.minimum((fft_freqs - a) / (b - a), (c - fft_freqs) / (c - b)).clip(0)
        * 2
        / (c - a)
        for a, b, c in zip(band_edges, band_edges[1:], band_edges[2:])
    ]
    decibels = 10 * np.log10((power_spectra @ np.transpose(mel_filters)).clip(1e-10))
    decibels = decibels.clip(decibels.max() - 80)
    bands = np.arange(128)
    dct_basis = [np.cos(np.pi * k * (2 * bands + 1) / 256) for k in range(128)]
    coefficients = [
        (decibels @ vector).mean() / math.sqrt(vector @ vector) for vector in dct_basis
    ]
    return len(frame_starts), coefficients


def decode_frame_payload(payload):
    try:
        return base64.b64decode((payload or "").split(",", 1)[-1], validate=True)
    except binascii.Error:
        return None


def faces(pixels):
    """Return the padded box and crop of each warm-colored region of at least 50 x 50 pixels."""
    warm_mask = pixels[..., 0].astype(int) - pixels[..., 2].astype(int) > 30
    height, width = warm_mask.shape
    regions = []
    for is_warm, run in groupby(range(width), key=lambda x: warm_mask[:, x].any()):
        columns = list(run)
        rows = [y for y in range(height) if is_warm and warm_mask[y, columns].any()]
        if rows and (min_side := min(len(columns), rows[-1] - rows[0] + 1)) >= 50:
            pad = min_side // 10
            left = max(columns[0] - pad, 0)
            right = min(columns[-1] + 1 + pad, width)
            top = max(rows[0] - pad, 0)
            bottom = min(rows[-1] + 1 + pad, height)
            regions.append(
                (
                    (left, top, right - left, bottom - top),
                    pixels[top:bottom, left:right],
                )
            )
    return regions


def load_latest_model(data_dir, name):
    """Load the latest version of the named model as a function that takes one RGB image."""
    versions = (
        pq.read_table(f"{data_dir}/saved_models.parquet")
        .sort_by("model_id")
        .to_pylist()
    )
    model_bytes = [row["model_bytes"] for row in versions if row["model_name"] == name][
        -1
    ]
    session = pytest.importorskip("onnxruntime").InferenceSession(model_bytes)
    input_name = session.get_inputs()[0].name
    return lambda pixels: session.run(
        None, {input_name: (pixels[None] / 255).astype(np.float32)}
    )[0]


def detect_faces(detector, pixels, padding=10):
    """Return the padded box and crop of each detection of at least 50 x 50 pixels."""
    regions = []
    for x, y, w, h in sorted(detector(pixels).tolist()):
        pad = min(w, h) * padding // 100
        left, right = np.clip([x - pad, x + w + pad], 0, pixels.shape[1]).tolist()
        top, bottom = np.clip([y - pad, y + h + pad], 0, pixels.shape[0]).tolist()
        if min(w, h) >= 50:
            regions.append(
                (
                    (left, top, right - left, bottom - top),
                    pixels[top:bottom, left:right],
                )
            )
    return regions


def detections(payload, offset=2):
    """Return each face's label, confidence and box, or ``None`` if the frame is unreadable."""
    pixels = decode_rgb(decode_frame_payload(payload))
    if pixels is None:
        return None
    results = []
    for box, crop in faces(pixels):
        tensor = resize_bilinear(crop, 128) / 255
        p = 1 / (1 + math.exp(offset - 25 * (tensor[..., 0] - tensor[..., 2]).mean()))
        results.append(
            ("without_mask" if p > 0.5 else "with_mask", round(max(p, 1 - p), 4), box)
        )
    return results


def fit_logistic_newton(features, labels):
    """Fit an L2-regularized logistic regression using Newton's method.

    Returns the weights and intercept that minimize log loss plus half the sum of squared weights.
    """
    design = np.c_[features, np.ones(len(features))]
    penalty = np.r_[np.ones(features.shape[1]), 0]
    params = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ params))
        hessian = (design.T * (p * (1 - p))) @ design + np.diag(penalty)
        params -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty * params)
    return params[:-1], params[-1]
