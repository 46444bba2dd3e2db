"""Answering dashboard lookup requests against published prediction runs.

Each request is answered against the run that was current when it arrived
(an as-of lookup), either as a year listing or as a building-name search.
Both lookups are equi-joins on pre-aggregated counts, so no request is ever
paired with every record of its run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hanok.functions.columns import one_json_value

# Leading and trailing white space of a search term, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Classify each request: 'rejected', 'year' listing or building-name 'search'.

    A request must be a JSON object with a ``year`` key; a query that is
    blank after trimming is rejected, a null or absent query asks for a year
    listing, anything else is a search for the trimmed term.
    """
    keys = F.json_object_keys("message")
    has_year = one_json_value("message") & F.coalesce(F.array_contains(keys, F.lit("year")), F.lit(False))
    parsed = F.from_json("message", "query string, year string")
    query = parsed["query"]
    term = F.regexp_replace(query, _EDGE_SPACE, "")
    kind = (
        F.when(~has_year, F.lit("rejected"))
        .when(query.isNotNull() & (term == F.lit("")), F.lit("rejected"))
        .when(query.isNull(), F.lit("year"))
        .otherwise(F.lit("search"))
    )
    return requests.select(
        "request_id",
        "received_at",
        kind.alias("kind"),
        parsed["year"].alias("year"),
        F.when(query.isNotNull(), term).alias("term"),
    )


def run_contents(scan: DataFrame) -> DataFrame:
    """Records per (run, publication time, filing year as text, building name).

    Every lookup table below derives from this one aggregation, so the
    prediction records are read once and its shuffle is reused.
    """
    return scan.groupBy(
        "run_id", "published_at", F.col("RCPT_YR").cast("string").alias("year"), "BLDG_NM"
    ).agg(F.count(F.lit(1)).alias("_n"))


def run_intervals(contents: DataFrame) -> DataFrame:
    """When each run was current: [start, end) between consecutive publications.

    Runs published at the same instant resolve to the greatest run id.  The
    window spans one row per publication, a table that grows with the number
    of model runs, not with the records.
    """
    published = contents.groupBy("run_id").agg(F.max("published_at").alias("start"))
    per_instant = published.groupBy("start").agg(F.max("run_id").alias("run_id"))
    w = Window.orderBy("start")
    return per_instant.withColumn("end", F.lead("start").over(w))


def assign_runs(parsed: DataFrame, intervals: DataFrame, last_day) -> DataFrame:
    """Attach the run current at each request's ``received_at`` (NULL before the first run).

    Intervals are spread over the calendar days they cover and joined on the
    request's day, an equi-join; the interval test then keeps exactly one.
    """
    last = F.lit(last_day).cast("date")
    days = intervals.select(
        "run_id",
        "start",
        "end",
        F.explode(
            F.sequence(F.to_date("start"), F.coalesce(F.to_date("end"), F.greatest(last, F.to_date("start"))))
        ).alias("day"),
    )
    req = parsed.withColumn("day", F.to_date("received_at"))
    cond = (
        (req["day"] == days["day"])
        & (days["start"] <= req["received_at"])
        & (days["end"].isNull() | (req["received_at"] < days["end"]))
    )
    return req.join(days, cond, "left").select(
        req["request_id"], req["received_at"], req["kind"], req["year"], req["term"], days["run_id"]
    )


def count_matches(with_runs: DataFrame, contents: DataFrame) -> DataFrame:
    """Add ``matches``: records of the request's run matching its year or containing its term.

    Each kind of request joins only its own counts, so the listings, which
    have no term, do not meet under one empty key.  Year listings join counts
    per (run, filing year), a few rows per run.  Searches join on
    substrings: each distinct name of a run is cut into the substrings whose
    lengths equal the lengths of that run's search terms, and those are
    joined with the terms, so the work follows the names and term lengths,
    not names times requests.
    """
    by_year = contents.groupBy("run_id", "year").agg(F.sum("_n").alias("_year_hits"))
    searches = with_runs.where((F.col("kind") == "search") & F.col("run_id").isNotNull())
    terms = searches.select("run_id", "term").distinct()
    lengths = terms.select("run_id", F.length("term").alias("_len")).distinct()
    names = contents.where(F.col("BLDG_NM").isNotNull()).groupBy("run_id", "BLDG_NM").agg(
        F.sum("_n").alias("_n")
    )
    cuts = (
        names.join(lengths, "run_id")
        .where(F.length("BLDG_NM") >= F.col("_len"))
        .select(
            "run_id",
            "BLDG_NM",
            "_n",
            "_len",
            F.explode(F.sequence(F.lit(1), F.length("BLDG_NM") - F.col("_len") + 1)).alias("_pos"),
        )
        .select("run_id", "BLDG_NM", "_n", F.expr("substring(BLDG_NM, _pos, _len)").alias("term"))
    )
    by_term = (
        cuts.join(terms, ["run_id", "term"])
        .dropDuplicates(["run_id", "BLDG_NM", "term"])
        .groupBy("run_id", "term")
        .agg(F.sum("_n").alias("_term_hits"))
    )

    def answers(rows: DataFrame, run_id: Column, matches: Column) -> DataFrame:
        return rows.select("request_id", "kind", run_id.cast("long").alias("run_id"), matches.cast("long").alias("matches"))

    run_id, nothing = F.col("run_id"), F.lit(None)
    listings = with_runs.where("kind = 'year'").join(by_year, ["run_id", "year"], "left")
    found = with_runs.where("kind = 'search'").join(by_term, ["run_id", "term"], "left")
    return (
        answers(with_runs.where("kind = 'rejected'"), nothing, nothing)
        .union(answers(listings, run_id, F.coalesce("_year_hits", F.lit(0))))
        .union(answers(found, run_id, F.coalesce("_term_hits", F.lit(0))))
    )


def answer_requests(requests: DataFrame, scan: DataFrame, last_day=None) -> DataFrame:
    """One answer per request: kind, the run current at arrival, and the number of matches.

    ``last_day`` bounds the open interval of the newest run; by default it
    is the day of the latest request (one scalar aggregate).
    """
    contents = run_contents(scan)
    return count_matches(requests_with_runs(requests, contents, last_day), contents)


def requests_with_runs(requests: DataFrame, runs: DataFrame, last_day=None) -> DataFrame:
    """Parsed requests with the run current at each; ``runs`` tells ``published_at`` of every ``run_id``."""
    parsed = parse_requests(requests)
    if last_day is None:
        last_day = parsed.agg(F.max(F.to_date("received_at"))).first()[0]
    return assign_runs(parsed, run_intervals(runs), last_day)
