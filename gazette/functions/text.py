"""Text helpers.

Spark has no Unicode-normalisation function, so NFC is a vectorised pandas
UDF (Arrow batches, one call per batch); everything else is a built-in
expression that stays in generated code.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing white space in Java's Unicode-aware sense.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing (Unicode) white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def code_points(col: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col).cast("bigint")


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (NULL stays NULL)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)
