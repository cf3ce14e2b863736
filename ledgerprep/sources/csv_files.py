"""Headed CSV files: writing a table in order, and reading it back with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprep.schemas import DEFAULT_NA_VALUES
from ledgerprep.sources.csv_exports import as_number, unquote
from ledgerprep.sources.csv_records import read_table_as_text
from ledgerprep.sources.tables import check_output_apart

# Options that keep every value intact: quotes doubled inside quoted fields, values
# with line breaks quoted, no trimming, empty strings quoted so they stay apart from
# nulls (written as nothing).
_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder (no index column); with ``order_by`` the part files hold rows in order.

    The sort is a distributed range sort, so part ``i`` holds the ``i``-th range of
    keys and concatenating the parts in name order gives the ordered table.
    """
    check_output_apart(df, path)
    out = df
    if order_by:
        out = df.orderBy(*order_by)
    out.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by :func:`write_csv`: empty field null, ``""`` the empty string.

    Columns are found by header name, in any order; an absent column is null.
    """
    raw = read_table_as_text(spark, path, lambda field: F.when(field != "", unquote(field)))
    return raw.select(*[(_typed(F.col(f"`{f.name}`"), f) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                        for f in schema.fields])


def _typed(text: Column, field: T.StructField) -> Column:
    """Text as the field's type, null if it is none. Whole numbers may be written with a point (``1.0``)."""
    if isinstance(field.dataType, T.StringType):
        return text
    if isinstance(field.dataType, T.DoubleType):
        return as_number(text)
    value = F.trim(text).try_cast(field.dataType)
    if not isinstance(field.dataType, T.IntegralType):
        return value
    number = as_number(text)
    return F.coalesce(value, F.when(number == F.floor(number), number).try_cast(field.dataType))


def known_columns(raw: DataFrame, schema: T.StructType, na_values: Sequence[str] = DEFAULT_NA_VALUES) -> DataFrame:
    """The columns of ``schema`` that ``raw`` has as text: missing tokens null, the rest cast.

    Absent columns stay absent, so a narrative can tell them from missing cells.
    """
    return raw.select(*[_typed(without_missing(F.col(f"`{f.name}`"), na_values), f).alias(f.name)
                        for f in schema.fields if f.name in raw.columns])


def without_missing(text: Column, na_values: Sequence[str] = DEFAULT_NA_VALUES) -> Column:
    """Text, or null where the whole cell is a missing-value token."""
    return F.when(~text.isin(list(na_values)), text)


def read_csv_with_na(spark: SparkSession, path: str, schema: T.StructType,
                     na_values: Sequence[str] = DEFAULT_NA_VALUES) -> DataFrame:
    """Read a headed CSV file, or a folder of them, with the columns of ``schema`` that it has."""
    return known_columns(read_table_as_text(spark, path), schema, na_values)
