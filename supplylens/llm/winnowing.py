"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and each window of ``window``
consecutive hashes keeps its smallest one, the rightmost of equal ones. Two
texts that share any passage of ``gram + window - 1`` characters therefore share
a kept hash, and its position says where the passage lies.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import map_columns

GRAM, WINDOW = 16, 48
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LOW = np.uint64(0xFFFFFFFF)
#: Characters hashed at once, which bounds the memory that a very long text takes.
BLOCK = 1 << 20


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hash of each run of ``gram`` code points.

    Rolling polynomial hash: the sum over a run is the difference of two
    running sums, brought to a common power by the base's inverse.
    """
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers(BASE, len(codes)), out=sums[1:])
    h = (sums[gram:] - sums[:-gram]) * powers(INVERSE, len(codes) - gram + 1)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h >> np.uint64(32)


def window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    """Minimum of each ``window`` consecutive keys, from minima over doubling spans."""
    span = 1
    while 2 * span <= window:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = window - span
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of ``text`` and their positions in code points.

    A text shorter than ``gram`` is one gram, one with fewer grams than a
    window is one window; an empty or null text keeps nothing.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    gram = min(gram, len(codes))
    kept = []
    step = BLOCK + window - 1
    for start in range(0, max(1, len(codes) - gram + 1 - window + 1), BLOCK):
        part = codes[start : start + step + gram - 1].astype(np.uint64)
        h = gram_hashes(part, gram)
        # Hash above, position counted down below: of equal hashes the rightmost is smallest.
        keys = (h << np.uint64(32)) | (LOW - np.arange(start, start + len(h), dtype=np.uint64))
        kept.append(window_minima(keys, min(window, len(h))))
    keys = np.concatenate(kept)
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys >> np.uint64(32), (LOW - (keys & LOW)).astype(np.int64)


def fingerprints(documents: DataFrame, columns: list[str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``documents`` with, for each text column ``c``, its fingerprint ``c_hashes`` and ``c_positions``.

    Both are arrays in order of position, empty for a null or empty text. Rows
    are otherwise unchanged; repeated ones each get the same fingerprint.
    """
    names = documents.columns
    kept = [f for f in documents.schema if f.name not in columns]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
        + [f"`{c}_hashes` array<long>, `{c}_positions` array<long>" for c in columns]
    )

    def setup():
        def run(*values):
            by = dict(zip(names, values, strict=True))
            out = [by[f.name] for f in kept]
            for c in columns:
                found = [winnow(t, gram, window) for t in by[c]]
                out += [[h.astype(np.int64) for h, _ in found], [p for _, p in found]]
            return out

        return run

    return map_columns(documents, schema, setup)


def likeness(a: str, b: str):
    """Share of the distinct hashes of two fingerprint columns that both hold; 1 for two empty ones."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)
