"""Byte-aligned variable-length encoding with separate control bytes (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. A control byte stores ``length - 1`` for four
integers in two bits each, starting at the least significant bits. Because lengths are stored separately,
decoding is a table lookup and a prefix sum, with no sequential dependency between data bytes.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup tables: the four byte lengths for each control byte, and the bit mask for each byte length.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
# For each control byte, which of the 16 bytes in a group of four 32-bit integers are stored.
_VALID_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    n_padding = -len(values) % 4
    padded = np.concatenate([values, np.zeros(n_padding, np.uint32)], dtype="<u4")
    extra_bytes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        extra_bytes[:, 0]
        | extra_bytes[:, 1] << 2
        | extra_bytes[:, 2] << 4
        | extra_bytes[:, 3] << 6
    )
    data = np.compress(
        _VALID_BYTE_MASKS.take(control, axis=0).ravel(), padded.view(np.uint8)
    )
    return control, data[: len(data) - n_padding]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from the control and data bytes produced by ``encode``."""
    lengths = _LENGTHS.take(control, axis=0).ravel()[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    # View four bytes at every byte offset. The mask clears the bytes that belong to subsequent integers.
    strided_view = np.ndarray(
        len(data), "<u4", np.concatenate([data, np.zeros(3, np.uint8)]), strides=(1,)
    )
    return strided_view.take(starts) & _MASKS.take(lengths)
