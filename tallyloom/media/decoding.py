"""Image and audio decoders. Truncated or corrupt files decode to ``None``.

Spark's image data source reads files rather than binary columns, so this module includes a basic
8-bit PNG decoder. Convert other formats once during directory ingestion, or pass a custom decoder
to any job that accepts ``decode``.
"""

from __future__ import annotations

import io
import struct
import wave
import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

ImageDecoder = Callable[[bytes | None], np.ndarray | None]

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_END = b"IEND\xae\x42\x60\x82"
# Channel count by PNG colour type: grayscale, RGB, grayscale with alpha, RGBA.
_PNG_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)


class Clip(NamedTuple):
    """16-bit audio samples with one column per channel, and the sample rate in Hz."""

    samples: np.ndarray
    rate: int


def decode_wav(content: bytes | None) -> Clip | None:
    """Decode a 16-bit PCM WAV file, which must be complete and contain at least one sample."""
    try:
        with wave.open(io.BytesIO(content or b"")) as reader:
            channels, sample_width, rate, num_frames, *_ = reader.getparams()
            data = reader.readframes(num_frames)
    except (wave.Error, EOFError, RuntimeError, struct.error):
        return None
    if (
        sample_width != 2
        or not num_frames
        or not rate
        or len(data) != num_frames * channels * sample_width
    ):
        return None
    return Clip(np.frombuffer(data, "<i2").reshape(num_frames, channels), rate)


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to a height x width x channels uint8 array, preserving its channels."""
    scanlines = _read_png_scanlines(content)
    return None if scanlines is None else _unfilter(*scanlines)


def decode_rgb(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to RGB, replicating grayscale and dropping alpha without blending."""
    pixels = decode_png(content)
    if pixels is None:
        return None
    return (
        pixels[..., :3] if pixels.shape[2] >= 3 else pixels[..., :1].repeat(3, axis=2)
    )


def png_size(content: bytes | None) -> tuple[int, int] | None:
    """Return a PNG's width and height, validating the whole file without reconstructing pixels."""
    scanlines = _read_png_scanlines(content)
    return None if scanlines is None else scanlines[1].shape[1::-1]


def is_truncated_png(content: bytes) -> bool:
    """Check whether a file has a PNG signature but no IEND chunk, which lenient decoders allow."""
    return content.startswith(_PNG_SIGNATURE) and _PNG_END not in content


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode a height x width x channels uint8 array as a PNG, Sub-filtered for fast decoding."""
    height, width, channels = pixels.shape
    color_type = next(
        code for code, count in _PNG_CHANNELS.items() if count == channels
    )
    deltas = np.diff(pixels, axis=1, prepend=np.uint8(0)).reshape(height, -1)
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0),
        b"IDAT" + zlib.compress(np.insert(deltas, 0, _SUB, axis=1).tobytes()),
        b"IEND",
    ]
    return _PNG_SIGNATURE + b"".join(
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )


def _read_png_scanlines(content: bytes | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Verify all checksums and return each scanline's filter type and the filtered pixels."""
    if not content or not content.startswith(_PNG_SIGNATURE):
        return None
    chunks: dict[bytes, list[bytes]] = {}
    offset = len(_PNG_SIGNATURE)
    try:
        while b"IEND" not in chunks:
            length, chunk_type = struct.unpack_from(">I4s", content, offset)
            end = offset + 8 + length
            if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
                content[offset + 4 : end]
            ):
                return None
            chunks.setdefault(chunk_type, []).append(content[offset + 8 : end])
            offset = end + 4
        width, height, bit_depth, color_type, *methods = struct.unpack(
            ">IIBBBBB", chunks[b"IHDR"][0]
        )
        size = height * (1 + width * _PNG_CHANNELS[color_type])
        inflater = zlib.decompressobj()
        data = inflater.decompress(b"".join(chunks[b"IDAT"]), size + 1)
    except (KeyError, OverflowError, struct.error, zlib.error):
        return None
    if (
        bit_depth != 8
        or any(methods)
        or not width * height
        or len(data) != size
        or not inflater.eof
    ):
        return None
    rows = np.frombuffer(data, np.uint8).reshape(height, -1)
    filters = rows[:, 0]
    return (
        None
        if filters.max() > _PAETH
        else (filters, rows[:, 1:].reshape(height, width, -1))
    )


def _unfilter(filters: np.ndarray, filtered: np.ndarray) -> np.ndarray:
    if filters.max() > _UP:
        return _unfilter_by_diagonals(filters, filtered)
    pixels = filtered.copy()
    if not filters.any():
        return pixels
    pixels[filters == _SUB] = filtered[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    run_bounds = np.flatnonzero(
        np.diff(filters[1:] == _UP, prepend=False, append=False)
    )
    for start, end in run_bounds.reshape(-1, 2):
        pixels[start : end + 1] = pixels[start : end + 1].cumsum(axis=0, dtype=np.uint8)
    return pixels


def _unfilter_by_diagonals(filters: np.ndarray, filtered: np.ndarray) -> np.ndarray:
    """Unfilter one anti-diagonal at a time, as pixels depend only on left and upper neighbours."""
    height, width, channels = filtered.shape
    # Zero-pad the top and left so each diagonal is a strided slice of the flattened image.
    pixels = (
        np.pad(filtered, ((1, 0), (1, 0), (0, 0)))
        .astype(np.int16)
        .reshape(-1, channels)
    )
    stride = width + 1
    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(height, diagonal + 1)
        start = stride + 1 + diagonal + top * width
        current, left, up, up_left = (
            pixels[start - offset :: width][: bottom - top]
            for offset in (0, 1, stride, stride + 1)
        )
        delta_up = up - up_left
        delta_left = left - up_left
        dist_left = abs(delta_up)
        dist_up = abs(delta_left)
        dist_up_left = abs(delta_up + delta_left)
        paeth = np.where(dist_up <= dist_up_left, up, up_left)
        paeth = np.where(dist_left <= np.minimum(dist_up, dist_up_left), left, paeth)
        current += filters[top:bottom, None].choose(
            [0, left, up, (left + up) >> 1, paeth]
        )
        current &= 255
    return pixels.reshape(height + 1, stride, channels)[1:, 1:].astype(np.uint8)
