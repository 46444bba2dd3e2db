"""Jobs over published prediction runs: dashboard table, chart, axis, pages, exports and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanok.functions import prediction_json
from hanok.operators import dashboard, lookup
from hanok.operators.reports import page_count as _page_count
from hanok.sinks.files import json_lines_overwrite, parquet_overwrite, variant_table_from_text
from hanok.sinks.storage import run_dir
from hanok.sources.predictions import json_records_scan as _scan
from hanok.sources.predictions import variant_table_scan
from hanok.sources.tables import read_table

VARIANT_TABLE = "raw_real"


def scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(read_table(spark, data_dir, "prediction_records"))


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published prediction records typed into rows."""
    return scanned(spark, data_dir)


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table: first ten records of each run, prediction rounded."""
    return dashboard.prediction_table(scanned(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted-versus-actual chart of each run."""
    return dashboard.chart_series(scanned(spark, data_dir))


def chart_series_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart over whole runs: one point per contract day."""
    return dashboard.chart_series_all_dates(scanned(spark, data_dir))


def price_axis_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart's padded price axis per run."""
    return dashboard.price_axis_range(dashboard.chart_series(scanned(spark, data_dir)))


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard pages each run fills at ten rows per page."""
    return _page_count(read_table(spark, data_dir, "prediction_records").select("run_id"), "run_id")


def prediction_residual_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each run's predictions were from the actual prices, per building use."""
    return dashboard.prediction_residual_by_usage(scanned(spark, data_dir))


def json_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export prediction records as JSON Lines with every key present and explicit nulls.

    The files replace those of an earlier run under ``out`` (by default a fresh folder).
    """
    out = out or run_dir(spark, "json_export")
    scan = scanned(spark, data_dir)
    lines = scan.select("record_id", prediction_json(scan).alias("line"))
    parquet_overwrite(lines, f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    json_lines_overwrite(stored, f"{out}/predictions_json")
    return stored


def variant_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records into the one-column VARIANT table ``raw_real`` and read typed fields back.

    Records that are not standard JSON are rejected and counted; the counts
    are stored next to the table.  Only ``raw_real`` is replaced.
    """
    out = run_dir(spark, "variant_table_load")
    records = read_table(spark, data_dir, "prediction_records")
    report = variant_table_from_text(records, "record", VARIANT_TABLE, f"{out}/{VARIANT_TABLE}")
    parquet_overwrite(report, f"{out}/load_report")
    return variant_table_scan(spark, VARIANT_TABLE)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard refresh, writing into a fresh folder under the session's shared folder."""
    return refresh_dashboard(spark, data_dir, run_dir(spark, "dashboard_refresh"))


def refresh_dashboard(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Refresh the dashboard from the newest run under ``out``: chart, table, axis and page count.

    The newest run is found by one scalar aggregate; its id then filters
    the scan, where Parquet can skip row groups of other runs.
    """
    scan = scanned(spark, data_dir)
    current = dashboard.current_run_id(scan)
    run = scan.where(F.col("run_id") == F.lit(current))
    points = dashboard.chart_series(run)
    parquet_overwrite(points, f"{out}/chart")
    stored = spark.read.parquet(f"{out}/chart")
    parquet_overwrite(dashboard.prediction_table(run), f"{out}/table")
    parquet_overwrite(dashboard.price_axis_range(stored), f"{out}/axis")
    parquet_overwrite(_page_count(run.select("run_id"), "run_id"), f"{out}/pages")
    return stored


def lookup_request_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every dashboard request against the run current when it arrived."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookup.answer_requests(requests, scanned(spark, data_dir))


# Published records typed in DuckDB; a bare NaN is quoted first because DuckDB's parser rejects it.
_SCAN_WITH = r"""WITH q AS (
  SELECT record_id, run_id, published_at, seq,
         regexp_replace(record, '(:\s*)NaN(\s*[,}])', '\1"NaN"\2', 'g') AS r FROM prediction_records),
o0 AS (SELECT record_id, run_id, published_at, seq, json_valid(r) AS valid, CASE WHEN json_valid(r) THEN r ELSE '{}' END AS r FROM q),
o AS (SELECT *, valid AND json_type(r) = 'OBJECT' AS ok FROM o0),
scan AS (
  SELECT record_id, run_id, published_at, seq,
    CASE WHEN ok AND json_type(r, '$.RCPT_YR') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.RCPT_YR') AS INTEGER) END AS RCPT_YR,
    CASE WHEN ok THEN json_extract_string(r, '$.BLDG_NM') END AS BLDG_NM,
    CASE WHEN ok THEN json_extract_string(r, '$.CTRT_DAY') END AS CTRT_DAY,
    CASE WHEN ok AND json_type(r, '$.THING_AMT') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.THING_AMT') AS INTEGER) END AS THING_AMT,
    CASE WHEN ok AND json_type(r, '$.prediction') = 'VARCHAR' AND json_extract_string(r, '$.prediction') = 'NaN' THEN CAST('NaN' AS DOUBLE)
         WHEN ok AND json_type(r, '$.prediction') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(r, '$.prediction') AS DOUBLE) END AS prediction,
    CASE WHEN ok THEN json_extract_string(r, '$.BLDG_USG') END AS BLDG_USG
  FROM o)"""

JSON_RECORDS_SCAN_SQL = f"{_SCAN_WITH} SELECT * FROM scan"

# Rounding of a prediction: ties away from zero, NULL and NaN show 0.
_ROUND = "CAST(CASE WHEN prediction IS NULL OR isnan(prediction) THEN 0 ELSE round(prediction) END AS BIGINT)"

_HEAD = f"""head AS (SELECT * FROM scan QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) <= 10)"""

PREDICTION_TABLE_SQL = f"""{_SCAN_WITH}, {_HEAD}
SELECT run_id, seq, RCPT_YR, BLDG_NM, CTRT_DAY, THING_AMT, {_ROUND} AS prediction, BLDG_USG FROM head"""

_CHART_WITH = f"""{_SCAN_WITH}, {_HEAD},
kept AS (SELECT * FROM head QUALIFY row_number() OVER (PARTITION BY run_id, CTRT_DAY ORDER BY seq) = 1),
pts AS (SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY seq) AS INTEGER) AS point, seq,
           BLDG_NM AS label, {_ROUND} AS predicted, THING_AMT AS actual FROM kept),
chart AS (SELECT run_id, point, seq, label, predicted, actual,
           CASE WHEN actual IS NULL THEN predicted ELSE least(predicted, actual) END AS low,
           CASE WHEN actual IS NULL THEN predicted ELSE greatest(predicted, actual) END AS high FROM pts)"""

CHART_SERIES_SQL = f"{_CHART_WITH} SELECT * FROM chart"

CHART_SERIES_ALL_DATES_SQL = f"""{_SCAN_WITH},
d AS (SELECT *, count(*) OVER (PARTITION BY run_id, CTRT_DAY) AS records FROM scan
      QUALIFY row_number() OVER (PARTITION BY run_id, CTRT_DAY ORDER BY seq) = 1),
pts AS (SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY seq) AS INTEGER) AS point, seq,
           CTRT_DAY, BLDG_NM AS label, {_ROUND} AS predicted, THING_AMT AS actual, records FROM d)
SELECT run_id, point, seq, CTRT_DAY, label, predicted, actual,
       CASE WHEN actual IS NULL THEN predicted ELSE least(predicted, actual) END AS low,
       CASE WHEN actual IS NULL THEN predicted ELSE greatest(predicted, actual) END AS high, records
FROM pts"""

PRICE_AXIS_RANGE_SQL = f"""{_CHART_WITH}
SELECT run_id, min(low) - 1000 AS axis_min, max(high) + 1000 AS axis_max FROM chart GROUP BY run_id"""

PAGE_COUNT_SQL = """SELECT run_id, count(*) AS records, CAST(ceil(count(*) / 10.0) AS BIGINT) AS pages
FROM prediction_records GROUP BY run_id"""

PREDICTION_RESIDUAL_BY_USAGE_SQL = f"""{_SCAN_WITH}
SELECT run_id, BLDG_USG, count(*) AS n, avg(prediction - THING_AMT) AS mean_error,
       avg(abs(prediction - THING_AMT)) AS mean_abs_error,
       count(*) FILTER (WHERE abs(prediction - THING_AMT) <= 0.1 * THING_AMT) AS within_10pct
FROM scan WHERE THING_AMT IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)
GROUP BY run_id, BLDG_USG"""

DASHBOARD_REFRESH_SQL = f"""{_CHART_WITH},
cur AS (SELECT arg_max(run_id, (published_at, run_id)) AS run_id FROM scan)
SELECT chart.* FROM chart JOIN cur USING (run_id)"""

LOOKUP_REQUEST_ANSWER_SQL = rf"""{_SCAN_WITH},
v AS (SELECT request_id, received_at, message, json_valid(message) AS valid FROM lookup_requests),
m AS (SELECT request_id, received_at, CASE WHEN valid THEN message ELSE '{{}}' END AS message,
             valid AND json_type(CASE WHEN valid THEN message ELSE '{{}}' END) = 'OBJECT' AS obj FROM v),
p AS (SELECT request_id, received_at,
        obj AND list_contains(json_keys(message), 'year') AS has_year,
        CASE WHEN obj THEN json_extract_string(message, '$.year') END AS year,
        CASE WHEN obj AND json_type(message, '$.query') NOT IN ('NULL') THEN json_extract_string(message, '$.query') END AS query
      FROM m),
k AS (SELECT request_id, received_at, year,
        regexp_replace(query, '^\s+|\s+$', '', 'g') AS term,
        CASE WHEN NOT has_year THEN 'rejected'
             WHEN query IS NOT NULL AND regexp_replace(query, '^\s+|\s+$', '', 'g') = '' THEN 'rejected'
             WHEN query IS NULL THEN 'year' ELSE 'search' END AS kind FROM p),
runs AS (SELECT published_at, max(run_id) AS run_id FROM (SELECT DISTINCT run_id, published_at FROM scan) GROUP BY published_at),
r AS (SELECT k.*, runs.run_id FROM k ASOF LEFT JOIN runs ON k.received_at >= runs.published_at)
SELECT request_id, kind, CASE WHEN kind <> 'rejected' THEN run_id END AS run_id,
  CASE WHEN kind = 'rejected' THEN NULL
       WHEN run_id IS NULL THEN 0
       WHEN kind = 'year' THEN (SELECT count(*) FROM scan s WHERE s.run_id = r.run_id AND CAST(s.RCPT_YR AS VARCHAR) = r.year)
       ELSE (SELECT count(*) FROM scan s WHERE s.run_id = r.run_id AND contains(s.BLDG_NM, r.term)) END AS matches
FROM r"""

VARIANT_TABLE_LOAD_SQL = rf"""{_SCAN_WITH}
SELECT s.RCPT_YR, s.BLDG_NM, s.CTRT_DAY, s.THING_AMT, s.prediction, s.BLDG_USG
FROM scan s JOIN prediction_records p USING (record_id)
WHERE json_valid(p.record) AND NOT regexp_matches(p.record, '(:\s*)NaN(\s*[,}}\]])')"""
