"""Name normalisation for comparing dimension labels."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_name(col: Column | str) -> Column:
    """Unicode NFC, whitespace runs collapsed to one space, trimmed, lower-cased.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF.  It is meant for dimension labels, not fact-sized columns.
    The function is built here, self-contained, so Python workers need only
    the standard library and pandas to run it.
    """
    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata

        def one(value: str) -> str:
            return " ".join(unicodedata.normalize("NFC", value).split()).lower()

        return values.map(one, na_action="ignore")

    udf = F.pandas_udf(normalize, T.StringType())
    return udf(F.col(col) if isinstance(col, str) else col)
