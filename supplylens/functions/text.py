"""Text normalisation of supplier names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def normalise_name(column: str | Column) -> Column:
    """Supplier name for matching: trimmed, inner spaces collapsed, upper case, Unicode NFC.

    Only the NFC step runs in Python (Arrow batches); apply it to distinct
    names so it touches each spelling once.
    """
    c = F.col(column) if isinstance(column, str) else column
    collapsed = F.upper(F.regexp_replace(F.trim(c), " {2,}", " "))
    return _nfc(collapsed)


@F.pandas_udf(T.StringType())
def _plain(texts: pd.Series) -> pd.Series:
    def plain(text: str) -> str:
        letters = unicodedata.normalize("NFD", text.upper())
        return " ".join("".join(c for c in letters if unicodedata.category(c)[0] != "M").split())

    return texts.map(lambda s: plain(s) if isinstance(s, str) else s)


def plain_text(column: str | Column) -> Column:
    """Text for comparing descriptions: upper case, without accents, white space trimmed and collapsed.

    It runs in Python, in Arrow batches; apply it to distinct texts.
    """
    return _plain(F.col(column) if isinstance(column, str) else column)
