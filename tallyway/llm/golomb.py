"""Golomb-Rice coding of sorted integers, using about log2(mean gap) + 1.5 bits per value."""

import struct

import numpy as np

_HEADER_FORMAT = "<IBq"


def encode(values: np.ndarray) -> bytes:
    """Delta-encode a non-empty, ascending array of non-negative integers as binary remainders and unary quotients."""
    gaps = np.diff(values)
    width = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    remainders = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8).ravel()
    unary_ends = np.cumsum((gaps >> width) + 1)
    quotients = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotients[unary_ends - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(gaps), width, values[0])
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(message: bytes) -> np.ndarray:
    """Decode a message produced by `encode` back into the original integers."""
    n_gaps, width, first_value = struct.unpack_from(_HEADER_FORMAT, message)
    bits = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: n_gaps * width].reshape(n_gaps, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[n_gaps * width :]), prepend=-1) - 1
    return np.cumsum(np.append(first_value, quotients << width | remainders))
