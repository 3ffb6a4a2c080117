"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

Each integer takes one to four little-endian data bytes. A control byte stores length minus one for four integers, two
bits each, low bits first (Stream VByte; Lemire, Kurz and Rupp, 2018). All control bytes precede the data.
Decoding is branchless: a lookup table maps each control byte to the positions of its data within 16 output bytes.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# For each control byte, a mask of which of the 16 bytes in its four integers are stored.
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(numbers: np.ndarray) -> bytes:
    """Encode integers as control bytes followed by data bytes."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    length_codes = np.zeros(_control_bytes(len(numbers)) * 4, np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        length_codes[: len(numbers)] += numbers > limit
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return (
        control.tobytes()
        + numbers.view(np.uint8).take(_places(control, len(numbers))).tobytes()
    )


def decode(coded: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from an array of bytes produced by :func:`encode`."""
    data_offset = _control_bytes(count)
    positions = _places(coded[:data_offset], count)
    data = coded[data_offset:]
    if len(positions) != len(data):
        raise ValueError(
            f"The control bytes announce {len(positions)} data bytes, but there are {len(data)}"
        )
    numbers = np.zeros(4 * count, np.uint8)
    numbers[positions] = data
    return numbers.view("<u4")


def _control_bytes(count: int) -> int:
    return (count + 3) // 4


def _places(control: np.ndarray, count: int) -> np.ndarray:
    return _STORED_BYTE_MASK.take(control, axis=0).ravel()[: 4 * count].nonzero()[0]
