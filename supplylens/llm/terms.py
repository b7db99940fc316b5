"""Words of texts and test items: runs of digits, letters and characters beyond ASCII.

Only A to Z are lower-cased, so words are the same byte for byte wherever they
are taken: in SQL for the few test items, in Python for the many documents.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KEPT = re.compile(rb"[0-9a-z\x80-\xff]")
#: Every byte of a word as itself, A to Z in lower case, any other byte as a space.
FOLD = bytes(c if _KEPT.match(bytes([c])) else 32 for c in bytes(range(256)).lower())
#: Words of test items that one task holds at a time; more items go in several blocks.
BLOCK_WORDS = 300_000


def split(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, none for null."""
    return text.translate(FOLD).split() if text else []


def words(text: Column | str) -> Column:
    """The same words as an array of strings."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(F.translate(column, UPPER, UPPER.lower()), F.lit(WORD), F.lit(0)), F.array())


def blocks(items: DataFrame, most: int = BLOCK_WORDS) -> list[DataFrame]:
    """``items(words, ...)`` dealt into parts of about ``most`` words, or of one item if that has more."""
    total = items.agg(F.sum(F.size("words")).alias("n")).first()["n"] or 0
    count = -(-total // most)
    if count < 2:
        return [items] if total else []
    block = F.pmod(F.xxhash64(*items.columns), F.lit(count))
    return [items.where(block == number) for number in range(count)]
