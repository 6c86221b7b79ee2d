"""Metadata and MFCC features for DataFrames of WAV clips. Undecodable clips get null outputs."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.media.batches import map_decoded
from tallyloom.media.decoding import Clip, decode_wav

# Standard analysis settings for mel-frequency cepstral coefficients (MFCCs).
SAMPLE_RATE = 22_050
FRAME_LENGTH = 2048
HOP_LENGTH = 512
MEL_BANDS = 128
DYNAMIC_RANGE_DB = 80

_FRAMES_PER_TRANSFORM = 1024


def with_clip_properties(df: DataFrame) -> DataFrame:
    """Add ``sample_rate``, ``channels``, ``sample_count`` per channel and ``duration_s``."""
    properties_df = map_decoded(
        df,
        "file_bytes",
        decode_wav,
        lambda clip: (clip.rate, clip.samples.shape[1], len(clip.samples)),
        "sample_rate int, channels int, sample_count bigint",
        keep_inputs=True,
    )
    return properties_df.withColumn(
        "duration_s", col("sample_count") / col("sample_rate")
    )


def with_mfcc(df: DataFrame, num_coefficients: int = MEL_BANDS) -> DataFrame:
    """Replace ``file_bytes`` with ``frame_count`` and the time-averaged ``mfcc`` of the whole clip.

    The coefficients follow Davis and Mermelstein (1980), using the Slaney mel scale.
    """
    window = np.hanning(FRAME_LENGTH + 1)[:-1]
    filterbank = _mel_filterbank()
    dct_basis = _dct_basis(num_coefficients)

    def extract_mfcc(clip: Clip) -> tuple[int, np.ndarray]:
        padded = np.pad(_resample_to_mono(clip), FRAME_LENGTH // 2)
        frames = sliding_window_view(padded, FRAME_LENGTH)[::HOP_LENGTH]
        chunks = np.split(
            frames, range(_FRAMES_PER_TRANSFORM, len(frames), _FRAMES_PER_TRANSFORM)
        )
        energies = np.vstack(
            [abs(np.fft.rfft(chunk * window)) ** 2 @ filterbank for chunk in chunks]
        )
        decibels = 10 * np.log10(np.maximum(energies, 1e-10))
        decibels = np.maximum(decibels, decibels.max() - DYNAMIC_RANGE_DB)
        # The DCT is linear, so apply it once to the mean frame.
        return len(frames), dct_basis @ decibels.mean(axis=0)

    output_schema = "frame_count int, mfcc array<double>"
    return map_decoded(df, "file_bytes", decode_wav, extract_mfcc, output_schema)


def _resample_to_mono(clip: Clip) -> np.ndarray:
    mono = clip.samples.mean(axis=1) / 32768
    if clip.rate == SAMPLE_RATE:
        return mono
    num_samples = -(-len(mono) * SAMPLE_RATE // clip.rate)
    return np.interp(
        np.arange(num_samples) * clip.rate / SAMPLE_RATE, np.arange(len(mono)), mono
    )


def _mel_filterbank() -> np.ndarray:
    """Build unit-area triangular filters, one per column. The mel scale is linear up to 1 kHz."""
    log_step = np.log(6.4) / 27
    mels = np.linspace(0, 15 + np.log(SAMPLE_RATE / 2 / 1000) / log_step, MEL_BANDS + 2)
    band_edges = np.where(
        mels < 15, mels * 200 / 3, 1000 * np.exp((mels - 15) * log_step)
    )
    fft_freqs = np.fft.rfftfreq(FRAME_LENGTH, 1 / SAMPLE_RATE)
    bands = sliding_window_view(band_edges, 3)
    return np.column_stack(
        [np.interp(fft_freqs, band, [0, 2 / np.ptp(band), 0]) for band in bands]
    )


def _dct_basis(num_coefficients: int) -> np.ndarray:
    """Return the first ``num_coefficients`` rows of the orthonormal DCT-II matrix."""
    angles = (
        np.outer(np.arange(num_coefficients), np.arange(MEL_BANDS) + 0.5)
        * np.pi
        / MEL_BANDS
    )
    basis = np.cos(angles) * np.sqrt(2 / MEL_BANDS)
    basis[0] /= np.sqrt(2)
    return basis
