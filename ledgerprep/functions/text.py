"""Field text as the narrative prints it, and Python-style float printing in Spark.

Transactions are printed the way a Python f-string prints a pandas row: text as
stored, a missing cell as ``nan``, an absent column as ``N/A`` and a double as its
shortest round-trip decimal (``repr``). Everything here is a JVM expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ABSENT_TEXT = "N/A"
MISSING_TEXT = "nan"

# Smallest normal double; below it Java's digit generation is least reliable.
_MIN_NORMAL = 2.2250738585072014e-308


def _digits_and_exponent(text: Column) -> tuple[Column, Column]:
    """Significant digits (no leading or trailing zeros) and decimal exponent of a number's text.

    Accepts both Java's ``Double.toString`` forms (``123.45``, ``1.2345E7``) and
    ``%e`` output (``1.2345e+07``) of a non-negative value.
    """
    int_part = F.regexp_extract(text, r"^([0-9]+)", 1)
    frac_part = F.regexp_extract(text, r"^[0-9]+\.([0-9]+)", 1)
    exp_text = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    exponent = F.coalesce(exp_text.try_cast("int"), F.lit(0))
    all_digits = F.concat(int_part, frac_part)
    no_lead = F.regexp_replace(all_digits, r"^0+", "")
    leading_zeros = F.length(all_digits) - F.length(no_lead)
    digits = F.regexp_replace(no_lead, r"0+$", "")
    e10 = F.length(int_part) - 1 - leading_zeros + exponent
    return digits, e10


def _shortest_scientific(a: Column) -> Column:
    """``%e`` text of ``a`` with the fewest digits that parses back to ``a`` (1 to 17 digits)."""
    tries = []
    for p in range(1, 18):
        s = F.format_string(f"%.{p - 1}e", a)
        tries.append(F.when(s.try_cast("double") == a, s))
    return F.coalesce(*tries)


def with_float_text(df: DataFrame, src: str, out: str, missing: str = MISSING_TEXT) -> DataFrame:
    """Add ``out``, the text Python's ``repr(float)`` gives for double column ``src``.

    Null and NaN print as ``missing``. Fixed notation for decimal exponents -4 .. 15
    (``1.0``, ``0.0001``, ``10000000.0``), exponent form elsewhere (``1e-05``,
    ``1e+16``). Values from 0.001 to 1e7 with at most 15 digits are printed by
    Spark's own cast, which already agrees with Python there; the rest go through
    staged projections, so each stage stays small enough for code generation.
    """
    x = F.col(src).cast("double")
    a, j, fast, neg = "__ft_a", "__ft_java", "__ft_fast", "__ft_neg"
    sci, digits, e10 = "__ft_sci", "__ft_digits", "__ft_e10"
    staged = df.withColumns({
        a: F.abs(x),
        j: F.abs(x).cast("string"),
        neg: F.startswith(x.cast("string"), F.lit("-")),
    }).withColumn(
        fast, F.coalesce(
            ~F.isnan(F.col(a)) & (F.col(a) >= F.lit(1e-3)) & (F.col(a) < F.lit(1e7)) & (F.length(F.col(j)) <= 16),
            F.lit(False)))
    slow = ~F.col(fast) & F.col(a).isNotNull() & ~F.isnan(F.col(a)) & (F.col(a) != F.lit(float("inf"))) \
        & (F.col(a) != F.lit(0.0))
    j_digits, _ = _digits_and_exponent(F.col(j))
    staged = staged.withColumn(
        sci, F.when(slow, F.when((F.length(j_digits) >= 16) | (F.col(a) < F.lit(_MIN_NORMAL)),
                                 _shortest_scientific(F.col(a))).otherwise(F.col(j))))
    d_col, e_col = _digits_and_exponent(F.col(sci))
    staged = staged.withColumns({digits: F.when(slow, d_col), e10: F.when(slow, e_col)})

    d, e = F.col(digits), F.col(e10)
    p = F.length(d)
    fixed_big = F.concat(
        F.rpad(d, e + 1, "0"),
        F.lit("."),
        F.when(p > e + 1, F.substring(d, e + 2, 400)).otherwise(F.lit("0")),
    )
    fixed_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
    exp_digits = F.abs(e).cast("string")
    scientific = F.concat(
        F.substring(d, 1, 1),
        F.when(p > 1, F.concat(F.lit("."), F.substring(d, 2, 400))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.length(exp_digits) < 2, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits),
    )
    body = (F.when((e >= 0) & (e < 16), fixed_big)
            .when((e < 0) & (e >= -4), fixed_small)
            .otherwise(scientific))
    sign = F.when(F.col(neg), F.lit("-")).otherwise(F.lit(""))
    text = (F.when(F.col(a).isNull() | F.isnan(F.col(a)), F.lit(missing))
            .when(F.col(fast), F.concat(sign, F.col(j)))
            .when(F.col(a) == F.lit(float("inf")), F.concat(sign, F.lit("inf")))
            .when(F.col(a) == F.lit(0.0), F.concat(sign, F.lit("0.0")))
            .otherwise(F.concat(sign, body)))
    return staged.withColumn(out, text).drop(a, j, fast, neg, sci, digits, e10)


def value_text(col: Column, data_type: T.DataType, missing: str = MISSING_TEXT) -> Column:
    """A non-double cell printed as Python prints it; null prints as ``missing``."""
    if isinstance(data_type, T.BooleanType):
        return F.when(col.isNull(), F.lit(missing)).when(col, F.lit("True")).otherwise(F.lit("False"))
    return F.coalesce(col.cast("string"), F.lit(missing))


def with_field_text(df: DataFrame, name: str, out: str, absent: str = ABSENT_TEXT,
                    missing: str = MISSING_TEXT) -> DataFrame:
    """Add ``out``, column ``name`` as narrative text; ``absent`` when the table lacks it."""
    if name not in df.columns:
        return df.withColumn(out, F.lit(absent))
    data_type = df.schema[name].dataType
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return with_float_text(df, name, out, missing)
    return df.withColumn(out, value_text(F.col(name), data_type, missing))
