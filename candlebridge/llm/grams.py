"""Hashed byte n-grams of many texts at once, in numpy.

The texts of an Arrow column lie in one buffer.  Shifting that buffer against
itself gives the n-gram at every position without a loop over texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Spaces put after each text, so that no n-gram reaches into the next one.
PAD = 4


def padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte array with a space before and ``PAD`` after each text, and where each begins (plus the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    blank = pa.scalar("", pa.large_string())
    joined = pc.binary_join_element_wise(blank, texts, pa.scalar(" " * (PAD - 1), pa.large_string()), pa.scalar(" ", pa.large_string()))
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, "<i8", len(joined) + 1 + joined.offset)[joined.offset :]
    return np.frombuffer(data, "u1")[bounds[0] : bounds[-1]], bounds - bounds[0]


def gram_hashes(data: np.ndarray, sizes: Sequence[int], buckets: int) -> list[np.ndarray]:
    """The bucket (a power of two of them) of the n-gram that starts at each byte, per size up to 4.

    N-grams of spaces alone are in bucket 0.
    """
    shift = np.uint32(33 - buckets.bit_length())
    code, blank, found = data.astype("u4"), 32, []
    for n in range(1, max(sizes) + 1):
        if n > 1:
            code[: 1 - n] |= data[n - 1 :].astype("u4") << np.uint32(8 * (n - 1))
            blank = blank << 8 | 32
        if n in sizes:
            # Multiplying by a large odd number spreads codes over the top bits.
            found.append(((code ^ np.uint32(blank)) * np.uint32(2654435761)) >> shift)
    return found
