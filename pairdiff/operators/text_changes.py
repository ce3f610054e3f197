"""Classifying changed text cells: cosmetic edits and null-versus-empty swaps.

Input is a cell-level change report (``column_changes``): key columns,
``column_name``, ``old_value`` (target) and ``new_value`` (source).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pairdiff.functions.names import cols


def fold_text(value: str) -> str:
    """NFC normalisation, then removal of surrounding white space, then full case folding."""
    return unicodedata.normalize("NFC", value).strip().casefold()


@pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else fold_text(v))


def cosmetic_cells(cells: DataFrame) -> DataFrame:
    """Changed cells whose two non-null values become equal after :func:`fold_text`.

    Spark has no built-in Unicode normalisation or full case folding, so the
    folding runs in an Arrow-batched pandas UDF; it only sees cells that
    already differ, a small share of the table.
    """
    both = cells.where(F.col("old_value").isNotNull() & F.col("new_value").isNotNull())
    return both.where(_fold(F.col("old_value")) == _fold(F.col("new_value")))


def null_empty_cells(cells: DataFrame) -> DataFrame:
    """Changed cells where one side is null and the other the empty string."""
    old_null = F.col("old_value").isNull() & (F.col("new_value") == F.lit(""))
    new_null = F.col("new_value").isNull() & (F.col("old_value") == F.lit(""))
    keys = [c for c in cells.columns if c not in ("column_name", "old_value", "new_value")]
    return cells.where(old_null | new_null).select(*cols(keys), "column_name", old_null.alias("old_is_null"))
