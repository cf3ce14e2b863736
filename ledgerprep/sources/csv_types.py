"""Column types of CSV exports that come without a schema.

Every cell is summed up by a few flags, which add up per column in the tasks, so one pass over
exports of any size finds all types. Missing-value tokens say nothing about a type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.schemas import DEFAULT_NA_VALUES
from ledgerprep.sources.csv_exports import headers, split_lines, unquote
from ledgerprep.sources.tables import written

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_WHOLE = r"^[+-]?\d+$"
_PADDED = r"^[+-]?0\d"  # 007 is an id, not a number
_BOOLEANS = ("true", "True", "TRUE", "false", "False", "FALSE")


def unique_names(header: Column) -> Column:
    """Header names, with repeats of ``name`` called ``name.1``, ``name.2`` and so on."""
    def named(name: Column, place: Column) -> Column:
        earlier = F.size(F.filter(F.slice(header, F.lit(1), place), lambda other: other == name))
        return F.when(earlier > 0, F.concat(name, F.lit("."), earlier.cast("string"))).otherwise(name)

    return F.transform(header, named)


def parsed_cells(lines: DataFrame, na_values: Sequence[str] = DEFAULT_NA_VALUES) -> DataFrame:
    """``file_name``, ``line_no``, and the ``names`` and ``cells`` of every well-formed data line; missing cells are null."""
    missing = F.lit(list(na_values))
    values = F.transform(F.transform("_fields", unquote), lambda v: F.when(~F.array_contains(missing, v), v))
    return split_lines(lines).where(F.col("_status") == "ok").select(
        "file_name", "line_no", unique_names(F.col("header")).alias("names"), values.alias("cells"))


def column_types(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per column: its type, and its cells with a value, without one, and with text that is no number.

    ``bigint`` needs whole numbers of at most 64 bits only, ``double`` numbers only, ``boolean`` true
    and false only. Any other column is a ``string``, and one without values a ``double``.
    """
    value, trimmed = F.col("value"), F.trim("value")
    whole = trimmed.rlike(_WHOLE) & trimmed.try_cast("bigint").isNotNull()
    number = trimmed.rlike(_NUMBER) & ~trimmed.rlike(_PADDED) & (whole | ~trimmed.rlike(_WHOLE))
    each = cells.select(F.explode(F.arrays_zip(F.col("names").alias("name"), F.col("cells").alias("value"))).alias("c")).select("c.*")
    counts = each.groupBy("name").agg(
        F.count("value").alias("n_values"), F.count_if(value.isNull()).alias("n_missing"),
        F.count_if(value.isNotNull() & ~number).alias("n_text"), F.count_if(number & whole).alias("n_whole"),
        F.count_if(value.isin(list(_BOOLEANS))).alias("n_boolean"))
    named = headers(lines).select(F.explode(unique_names(F.col("header"))).alias("column_name")).distinct()
    known = named.join(counts, F.col("column_name") == F.col("name"), "left").fillna(0)
    kind = (F.when(F.col("n_values") == 0, "double").when(F.col("n_whole") == F.col("n_values"), "bigint")
            .when(F.col("n_text") == 0, "double").when(F.col("n_boolean") == F.col("n_values"), "boolean").otherwise("string"))
    return known.select("column_name", kind.alias("type"), "n_values", "n_missing", "n_text")


def typed_table(cells: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """The rows as one table: file, line number and every column of ``types``, null in files without it.

    A cell that its column's type cannot hold is null, which only happens with declared types.
    """
    def column(name: str, kind: str) -> Column:
        at = F.array_position("names", F.lit(name)).cast("int")
        text = F.when(at > 0, F.try_element_at("cells", at))
        return (text if kind == "string" else F.trim(text).try_cast(kind)).alias(name)

    return cells.select("file_name", "line_no", *[column(name, kind) for name, kind in types.items()])


def load_untyped(lines: DataFrame, path: str, declared: Mapping[str, str] | None = None,
                 na_values: Sequence[str] = DEFAULT_NA_VALUES) -> DataFrame:
    """Write all rows of the exports to ``path`` with the types found, and return these (see :func:`column_types`).

    ``declared`` gives single columns' types, as in ``{"merchant_id": "string"}``, instead of those found.
    """
    cells = written(parsed_cells(lines, na_values), "csv-cells")
    found = written(column_types(lines, cells), "csv-types")
    unknown = set(declared or {}) - {r["column_name"] for r in found.select("column_name").collect()}
    if unknown:
        raise ValueError(f"no export has a column {', '.join(sorted(unknown))}")
    types = {r["column_name"]: r["type"] for r in found.orderBy("column_name").collect()} | dict(declared or {})
    typed_table(cells, types).write.parquet(path)
    return found
