"""Lossless encoding and compression of measurements, for use inside Arrow UDFs."""

import zlib

import numpy as np


def quantise_with_residuals(
    values: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Quantise to int16 with residuals, so that ``quantised / scale + residuals`` equals ``values`` in their dtype.

    Decimal fractions compress poorly as floats, but have a zero residual when they fit the scale. For values that
    are too large or too precise, the residual stores whatever the quantised value cannot represent.
    """
    in_range = np.abs(values) < np.iinfo(np.int16).max / scale
    quantised = np.rint(np.where(in_range, values, 0) * scale).astype(np.int16)
    dequantised = (quantised / scale).astype(values.dtype)
    is_lossless = dequantised + (values - dequantised) == values
    return quantised * is_lossless, np.where(is_lossless, values - dequantised, values)


def compress_rows(rows: np.ndarray) -> bytes:
    """Compress a structured array with zlib, applying a byte shuffle first so that similar bytes are adjacent."""
    return zlib.compress(
        rows.view(np.uint8).reshape(len(rows), rows.itemsize).T.tobytes()
    )


def decompress_rows(data: bytes, dtype: np.dtype) -> np.ndarray:
    """Restore a structured array from the output of :func:`compress_rows`."""
    byte_columns = np.frombuffer(zlib.decompress(data), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.frombuffer(byte_columns.T.tobytes(), dtype)
