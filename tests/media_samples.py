"""Builders for small PNG, WAV, ONNX and camera test inputs, encoded from the format specs."""

import base64
import io
import struct
import wave
import zlib

import numpy as np

SKIN = (224, 172, 130)
CLOTH = (90, 160, 220)
WALL = (200, 205, 210)


def png_chunk(chunk_type, data):
    checksum = struct.pack(">I", zlib.crc32(chunk_type + data))
    return struct.pack(">I", len(data)) + chunk_type + data + checksum


def png(pixels, filters=(0,)):
    """Encode gray, gray-alpha, RGB or RGBA pixels as PNG, cycling through ``filters`` by row."""
    pixels = np.atleast_3d(np.asarray(pixels, np.uint8))
    height, width, channels = pixels.shape
    rows = pixels.reshape(height, -1).tolist()
    data = bytearray()
    for row_idx, row in enumerate(rows):
        filter_type = filters[row_idx % len(filters)]
        prev_row = rows[row_idx - 1] if row_idx else [0] * len(row)
        data += bytes(
            [
                filter_type,
                *(
                    _apply_png_filter(row, prev_row, channels, filter_type)
                    if filter_type
                    else row
                ),
            ]
        )
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    chunks = [(b"IHDR", header), (b"IDAT", zlib.compress(bytes(data))), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(png_chunk(*chunk) for chunk in chunks)


def _apply_png_filter(row, prev_row, channels, filter_type):
    for idx, value in enumerate(row):
        left, upper_left = (
            (row[idx - channels], prev_row[idx - channels])
            if idx >= channels
            else (0, 0)
        )
        up = prev_row[idx]
        paeth = min(
            (left, up, upper_left),
            key=lambda neighbor: abs(left + up - upper_left - neighbor),
        )
        yield (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256


def make_noise_image(height, width, channels=3, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def wav(samples, sample_rate=22050, width=2):
    """Encode samples (one column per channel) as WAV with ``width`` bytes per sample."""
    samples = np.asarray(samples, f"<i{width}")
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams(
            (
                samples.shape[1] if samples.ndim == 2 else 1,
                width,
                sample_rate,
                0,
                "NONE",
                "",
            )
        )
        writer.writeframes(samples.tobytes())
    return buffer.getvalue()


def make_sine_wave(frequency, num_samples=4000, sample_rate=22050):
    return (
        12000 * np.sin(2 * np.pi * frequency * np.arange(num_samples) / sample_rate)
    ).astype(np.int16)


def make_face_image(*faces, height=96, width=160):
    """Draw a skin-colored rectangle on a plain background for each ``(x, y, w, h, masked)``."""
    pixels = np.full((height, width, 3), WALL, np.uint8)
    for x, y, w, h, masked in faces:
        pixels[y : y + h, x : x + w] = SKIN
        if masked:
            pixels[y + h // 3 : y + h - 2, x + 2 : x + w - 2] = CLOTH
    return pixels


def payload(content, prefix="data:image/png;base64,"):
    return prefix + base64.b64encode(content).decode()


def make_averaging_model(*axes):
    """Return the protobuf bytes of an ONNX model with a single ReduceMean node over ``axes``."""

    def field(field_number, *parts):
        if isinstance(parts[0], int):
            return bytes([field_number << 3, parts[0]])
        return bytes([field_number << 3 | 2, len(b"".join(parts))]) + b"".join(parts)

    float_type = field(2, field(1, field(1, 1)))
    axes_attr = field(
        5, field(1, b"axes"), *(field(8, axis) for axis in axes), b"\xa0\x01\x07"
    )
    node = field(1, field(1, b"x"), field(2, b"p"), field(4, b"ReduceMean"), axes_attr)
    graph_io = field(11, field(1, b"x"), float_type), field(
        12, field(1, b"p"), float_type
    )
    return (
        field(1, 7) + field(7, node, field(2, b"g"), *graph_io) + field(8, field(2, 13))
    )
