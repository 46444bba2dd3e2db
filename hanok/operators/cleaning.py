"""Typing, deduplication and filtering of feed records.

The cleaning chain is fixed: type the raw fields, keep one record per
building and contract day (the earliest in feed order), then drop records on
the excluded floor and records without a building name.  Deduplication comes
first, so a key whose survivor is filtered out disappears entirely even when
another of its records was valid.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hanok.functions import lenient_float, lenient_int, parse_contract_date
from hanok.schema import CLEAN_COLUMNS, FLOAT_FIELDS, INT_FIELDS, RAW_FIELDS

DEDUP_KEYS = ("BLDG_NM", "CTRT_DAY")
EXCLUDED_FLOOR = -1


def typed_columns(include_day: bool = True) -> dict[str, Column]:
    """The typing rule for each field that gets a type."""
    cols: dict[str, Column] = {f: lenient_int(f) for f in INT_FIELDS}
    cols.update({f: lenient_float(f) for f in FLOAT_FIELDS})
    if include_day:
        cols["CTRT_DAY"] = parse_contract_date("CTRT_DAY")
    return cols


def cast_numeric_columns(df: DataFrame, order_key: str = "row_id", carry: Sequence[str] = ()) -> DataFrame:
    """Type the raw fields: integers, 32-bit floats and the contract date.

    Text that does not read as its type becomes NULL.  Text fields are copied
    unchanged.  The result has the ``carry`` columns, ``order_key`` and the
    11 fields in feed order.
    """
    return df.withColumns(typed_columns()).select(*carry, order_key, *RAW_FIELDS)


def dedup_transactions(
    df: DataFrame, keys: Sequence[str] = DEDUP_KEYS, order_by: str = "row_id"
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` for each key; NULL keys match each other.

    ``row_number() == 1`` lets Spark place a partial group limit before the
    shuffle, so every map task sends at most one row per key: a key holding
    a large share of the rows does not overload the task that owns it.
    The window's partition key starts with a 64-bit hash of the key, a
    function of it that changes no group but gives the sorts a prefix that
    tells rows apart, where long names often share their first bytes.
    """
    return first_per_key(df, keys, [F.col(order_by).asc()])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (``row_number() == 1``), NULL keys matching."""
    w = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def filter_floor(df: DataFrame, excluded: int = EXCLUDED_FLOOR) -> DataFrame:
    """Drop rows on the excluded floor and rows whose floor is unknown."""
    return df.where(F.col("FLR") != F.lit(excluded))


def filter_named_buildings(df: DataFrame, drop_blank: bool = False) -> DataFrame:
    """Drop rows without a building name; empty and blank names stay unless ``drop_blank``."""
    cond = F.col("BLDG_NM").isNotNull()
    if drop_blank:
        cond = cond & (F.trim(F.col("BLDG_NM")) != F.lit(""))
    return df.where(cond)


def clean_transactions(
    raw: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    order_key: str = "row_id",
    excluded_floor: int = EXCLUDED_FLOOR,
    drop_blank: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Type, deduplicate, then filter raw feed records (the project's cleaning chain).

    Only the contract day, part of the dedup key, is parsed before the
    shuffle; the other fields are typed after the dedup, on the surviving
    rows and in the post-shuffle stage.  Typing is per row, so the result is
    the same as typing everything first.  ``carry`` columns are kept as they
    are; a carried column that splits the data (such as a requested year)
    belongs in ``keys`` too.
    """
    dated = raw.withColumn("CTRT_DAY", parse_contract_date("CTRT_DAY"))
    kept = dedup_transactions(dated.select(*carry, order_key, *RAW_FIELDS), keys, order_key)
    typed = kept.withColumns(typed_columns(include_day=False)).select(*carry, order_key, *RAW_FIELDS)
    return filter_named_buildings(filter_floor(typed, excluded_floor), drop_blank)


def build_year(c: str = "ARCH_YR") -> Column:
    """Year built under the integer rule; '0' stays 0, '' becomes NULL."""
    return lenient_int(c)


def filter_build_year(df: DataFrame) -> DataFrame:
    """Keep rows whose year built reads as an integer, with ``ARCH_YR`` typed as INT."""
    return df.withColumn("ARCH_YR", build_year()).where(F.col("ARCH_YR").isNotNull())


def filter_year(df: DataFrame, year: int | None = None) -> DataFrame:
    """Rows of one filing year (``RCPT_YR``); the default is the current year."""
    if year is None:
        return df.where(F.col("RCPT_YR") == F.year(F.current_date()))
    return df.where(F.col("RCPT_YR") == F.lit(int(year)))


def search_transactions(
    df: DataFrame, building: str | None = None, day: _dt.date | str | None = None
) -> DataFrame:
    """Rows whose name contains ``building`` exactly and/or whose contract day is ``day``.

    A blank term is an error, not an empty answer.  Matching is exact: case,
    spaces and Unicode form matter.
    """
    if building is None and day is None:
        raise ValueError("search needs a building term or a contract day")
    cond = F.lit(True)
    if building is not None:
        if not str(building).strip():
            raise ValueError("search term is blank")
        cond = cond & F.col("BLDG_NM").contains(F.lit(building))
    if day is not None:
        if isinstance(day, str):
            if not day.strip():
                raise ValueError("search day is blank")
            day = _dt.date.fromisoformat(day) if "-" in day else _dt.datetime.strptime(day, "%Y%m%d").date()
        cond = cond & (F.col("CTRT_DAY") == F.lit(day))
    return df.where(cond)


def select_transaction_columns(df: DataFrame) -> DataFrame:
    """Keep ``row_id`` and the 11 fields in their fixed order."""
    return df.select(*CLEAN_COLUMNS)
