"""Words and word shingles of whole texts, as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Only A-Z are lower-cased, so the words do not
depend on a locale or a Unicode version.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8; none for a null or blank text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one function."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles.

    A text of fewer words gives its whole word sequence as the only shingle;
    a text without words gives an empty array.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    width = min(size, len(found))
    rows = len(found) - width + 1
    total = np.full(rows, width, np.uint64)
    for i in range(width):
        total = total * MULTIPLIER + hashed[i:i + rows]
    return np.unique(mix(total))
