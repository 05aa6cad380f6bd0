"""Texts as arrays of code points, for operators that work on characters in bulk."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all ``texts`` end to end, and how many each text has (0 for null)."""
    lengths = np.fromiter((len(t) if t else 0 for t in texts), np.int64, len(texts))
    joined = "".join(t for t in texts if t)
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), lengths


@lru_cache(maxsize=1)
def lower_case_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is not a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table
