"""Native column expressions for the feed's text fields.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.  They never raise on bad input, which keeps the
jobs correct under ANSI mode: text that does not read as the wanted type
becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integer rule: an optional sign, digits, and optionally a dot with digits.  The
# integer part is kept, so '3.9' reads as 3 and '-1.0' as -1.
INT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]+)?\z"
# Float rule: a plain decimal number, no exponent, no thousands separator.
FLOAT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Contract days are exactly eight ASCII digits, yyyyMMdd.
DAY_PATTERN = r"^[0-9]{8}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_json_value(c: str | Column) -> Column:
    """Whether text is one complete JSON value with nothing after it.

    Spark's JSON parsers stop at the end of the first value, so the text is put
    into an array.  There it has to be the only element, and an element put
    after it has to be the second; text that closes the array by itself hides
    the added element and fails.
    """
    c = _col(c)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def lenient_int(c: str | Column) -> Column:
    """Read text as a 32-bit integer, truncating a decimal part; NULL otherwise.

    Spaces around the text are ignored.  Out-of-range values, thousands
    separators, exponents and any other text give NULL.
    """
    return F.regexp_extract(F.trim(_col(c)), INT_PATTERN, 1).try_cast("int")


def lenient_float(c: str | Column) -> Column:
    """Read a plain decimal number as the nearest 32-bit float; NULL otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(FLOAT_PATTERN), t.try_cast("float"))


def parse_contract_date(c: str | Column) -> Column:
    """Read an eight-digit ``yyyyMMdd`` day as a DATE; NULL unless it is a real day."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def format_price(c: str | Column) -> Column:
    """Whole number with a comma every three digits, ties rounded to even ('86,815')."""
    return F.format_number(_col(c), 0)


def format_contract_date(c: str | Column) -> Column:
    """A date as 'YYYY-MM-DD' text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def round_prediction(c: str | Column) -> Column:
    """Nearest whole number, ties away from zero; NULL and NaN show as 0."""
    c = _col(c).cast("double")
    return F.coalesce(F.round(F.nanvl(c, F.lit(0.0)), 0), F.lit(0.0)).try_cast("long")


def price_band(predicted: str | Column, actual: str | Column) -> tuple[Column, Column]:
    """The lesser and greater of a rounded prediction and the actual price.

    ``least`` and ``greatest`` skip NULLs, so a missing actual price gives a
    band of the prediction alone.
    """
    p, a = _col(predicted), _col(actual).cast("long")
    return F.least(p, a), F.greatest(p, a)


def prediction_json(df: DataFrame) -> Column:
    """One published prediction as a JSON object with every key present.

    The contract day is 'YYYY-MM-DD' text, a NaN prediction is written as
    null and NULLs are written out, never omitted.
    """
    day = F.col("CTRT_DAY")
    if dict(df.dtypes)["CTRT_DAY"] == "date":
        day = format_contract_date(day)
    obj = F.struct(
        F.col("RCPT_YR"),
        F.col("BLDG_NM"),
        day.alias("CTRT_DAY"),
        F.col("THING_AMT"),
        F.when(~F.isnan("prediction"), F.col("prediction")).alias("prediction"),
        F.col("BLDG_USG"),
    )
    return F.to_json(obj, {"ignoreNullFields": "false"})
