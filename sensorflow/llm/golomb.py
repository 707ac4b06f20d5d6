"""Golomb-Rice coding of sorted whole numbers, in numpy.

A code holds the gaps between neighbours: the low ``k`` bits of each gap as they are, the rest in
unary.  The two parts are kept one after the other, so that both decode without a loop over values.
"""

from __future__ import annotations

import numpy as np


def rice_bits(count: int, span: int) -> int:
    """The number of plain bits that suits ``count`` values spread evenly over ``span``."""
    return max(0, int(np.log2(max(1.0, 0.69 * span / max(1, count)))))


def encode(values: np.ndarray, k: int) -> bytes:
    """Code ascending values from 0 on; equal neighbours are allowed."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    ends = np.cumsum((gaps >> k) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    plain = (gaps[:, None] >> np.arange(k)) & 1
    return np.packbits(np.concatenate([unary, plain.astype(np.uint8).ravel()])).tobytes()


def decode(code: bytes, count: int, k: int) -> np.ndarray:
    """The ``count`` values of a code made with the same ``k``."""
    if not count:
        return np.zeros(0, np.int64)
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count] + 1
    plain = bits[ends[-1]:ends[-1] + count * k].reshape(count, k)
    gaps = (np.diff(ends, prepend=0) - 1 << k) + plain @ (1 << np.arange(k))
    return np.cumsum(gaps)
