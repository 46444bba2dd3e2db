"""Shared DuckDB SQL fragments stating the typing and cleaning rules.

They are used only to check the Spark jobs: each is a CTE body over the
landed tables, registered as views under their own names.
"""

# Integer rule: trim spaces, keep the integer part of [sign]digits[.digits], else NULL.
def int_rule(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(trim({c}), '^([+-]?[0-9]+)([.][0-9]+)?$', 1), '') AS INTEGER)"


# Float rule: a trimmed plain decimal number as FLOAT, else NULL.
def float_rule(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(trim({c}) AS FLOAT) END"
    )


# Date rule: exactly eight ASCII digits naming a real day.
def day_rule(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(TRY_STRPTIME({c}, '%Y%m%d') AS DATE) END"


# Price text: mean rounded half to even, thousands separators.
def price_text(c: str) -> str:
    return f"format('{{:,}}', CAST(round_even({c}, 0) AS BIGINT))"


def typed_select(source: str, key: str = "row_id") -> str:
    return f"""SELECT DISTINCT {key},
      {int_rule('RCPT_YR')} AS RCPT_YR, CGG_NM, BLDG_NM, {day_rule('CTRT_DAY')} AS CTRT_DAY,
      {int_rule('THING_AMT')} AS THING_AMT, {float_rule('ARCH_AREA')} AS ARCH_AREA,
      {float_rule('LAND_AREA')} AS LAND_AREA, {int_rule('FLR')} AS FLR, ARCH_YR, BLDG_USG, DCLR_SE
    FROM {source}"""


TYPED_CTE = f"typed AS ({typed_select('deal_records')})"

DEDUP_CTE = """dedup AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY BLDG_NM, CTRT_DAY ORDER BY row_id) = 1)"""

CLEAN_CTE = """clean AS (
    SELECT * FROM dedup WHERE FLR IS NOT NULL AND FLR <> -1 AND BLDG_NM IS NOT NULL)"""

# typed, dedup and clean over deal_records.
CLEAN_WITH = f"WITH {TYPED_CTE},\n{DEDUP_CTE},\n{CLEAN_CTE}"


def summary_select(group: str, with_deals: bool = False) -> str:
    deals = "count(*) AS deals, " if with_deals else ""
    return (
        f"SELECT {group}, {deals}min(THING_AMT) AS min_price, max(THING_AMT) AS max_price, "
        f"{price_text('avg(THING_AMT)')} AS avg_price"
    )
