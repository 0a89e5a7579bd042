"""Text keys that need Unicode normalisation, which Spark has no built-in for.

The Python step is a vectorised pandas UDF over Arrow batches. Callers apply
it after aggregating to distinct words, and ``with_word_key`` sends only
non-ASCII words through it: for ASCII text, NFC is the identity and Spark's
own trim and lower give the same key inside generated code.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Python workers receive this module's task code by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(word: str | None) -> str | None:
    if word is None:
        return None
    return unicodedata.normalize("NFC", word.strip()).lower()


@F.pandas_udf(T.StringType())
def _folded(words: pd.Series) -> pd.Series:
    return words.map(_fold, na_action="ignore")


def word_key(column: Column | str) -> Column:
    """Word with surrounding white space removed, in NFC form, lower-cased by
    full Unicode rules ("STRASSE" gives "strasse"; "straße" stays)."""
    c = F.col(column) if isinstance(column, str) else column
    return _folded(c)


# The characters Python's str.strip() removes from ASCII text.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f"


def with_word_key(df: DataFrame, column: str = "word", name: str = "word_key") -> DataFrame:
    """``df`` with the word key of ``column`` added as ``name``."""
    non_ascii = F.col(column).rlike("[^\\x00-\\x7F]")
    plain = df.where(~non_ascii).withColumn(name, F.lower(F.trim(F.col(column), F.lit(ASCII_WHITESPACE))))
    other = df.where(non_ascii).withColumn(name, word_key(column))
    return plain.unionByName(other)
