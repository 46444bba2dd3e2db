"""Conversations rebuilt from the passages that messages quote.

A reply repeats what it answers behind ``>`` marks, one per level.  A quoted
passage is the own text of an older message, whole or in part, so equal hashes
of passages or of their paragraphs link the two.  Where several messages hold the
same words, the deeper quote that a passage answers tells them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hanok.llm.tables import join_spread, stored

_MARKS = r"^(?:[ \t]*>)+[ \t]?"


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order messages by what they reply to, and leave out their quotes.

    ``messages`` holds ``message_id`` and ``text``; a reply has a larger id than
    what it answers.  Returns per row ``message_id``, ``thread_id`` (the first message of
    the conversation), ``reply_to`` (null for a first message), ``depth`` (number of
    replies before it) and ``text`` without quoted lines.  Ordering by
    ``thread_id``, ``depth`` and ``message_id`` puts every message after the one it answers.

    White space does not matter when passages are compared.  A quoted passage belongs
    to the message that holds it whole, or else its longest paragraph.  Among several, one
    that answers the same deeper quote comes first, then the smallest id.  A message that quotes
    several replies to the latest of them.  Deeper quotes count where no passage above
    them is found, or only in messages that do not answer the same.  Quotes of unknown
    messages are left out without a link.  A null text stays null and links to nothing;
    rows that repeat a ``message_id`` share one place.
    """
    parsed = messages.select(
        F.col("message_id").cast("long").alias("message_id"), _lines(F.col("text")).alias("lines"), F.col("text").isNull().alias("no_text")
    )
    passages = stored(_passages(parsed), "quotations")
    originals = passages.where("level = 0").groupBy("hash").agg(F.min("message_id").alias("original"))
    found = join_spread(passages.where("level > 0"), originals, ["hash"], "message_id").where("original < message_id")
    best = F.max_by(F.struct(F.col("fit") > 0, -F.col("level"), "original"), F.struct("size", "fit", -F.col("original")))
    found = found.groupBy("message_id", "run").agg(best.alias("best"))
    links = found.groupBy("message_id").agg(F.max("best")["original"].alias("reply_to"))
    ids = parsed.select("message_id").distinct().join(links, "message_id", "left")
    places = _places(stored(ids, "quotations"))

    own = F.array_join(F.transform(F.filter("lines", lambda x: x.level == 0), lambda x: x.content), "\n")
    own = F.when(~F.col("no_text"), F.regexp_replace(own, r"^\s+|\s+$", ""))
    return parsed.select("message_id", own.alias("text")).join(places, "message_id", "left").select(
        "message_id", "thread_id", "reply_to", "depth", "text"
    )


def _lines(text: Column) -> Column:
    """Level and content of every line."""
    return F.transform(
        F.split(text, "\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, _MARKS, "").alias("content"),
        ),
    )


def _passages(parsed: DataFrame) -> DataFrame:
    """Hashes of the runs of lines of one level and of their paragraphs, with and without the deeper run that they follow.

    ``run`` numbers the runs of a message and ``size`` is the length of the hashed words.
    ``fit`` is 2 for a hash with the deeper run (or with none, if there is none), 1 for
    a hash of the words alone if no deeper run could contradict it, and 0 otherwise.
    A whole run is paired with each paragraph of the deeper one, a paragraph with the first
    and last of them, so the number of hashes grows with the length of a message only.
    """
    # Outer generators, because for others the planner computes each array once more to leave out empty ones.
    marked = F.transform(
        "lines",
        lambda x: F.when(F.trim(x.content) == "", "\x03").otherwise(
            F.concat(
                F.lit("\x01"),
                x.level.cast("string"),
                F.lit("\x02"),
                F.translate(x.content, "\x01\x02\x03\x04", "    "),
                F.lit("\x04"),
                x.level.cast("string"),
            )
        ),
    )
    joined = F.regexp_replace(F.array_join(marked, ""), "\x04(\\d+)(\x03*)\x01\\1\x02", "$2 ")
    runs = parsed.select("message_id", F.filter(F.split(joined, "\x01"), lambda run: run.contains("\x02")).alias("runs"))
    none = F.array(F.lit(None).cast("string"))
    pairs = F.zip_with("runs", F.concat(none, "runs"), lambda run, before: F.struct(run.alias("run"), before.alias("before")))
    runs = runs.select("message_id", F.posexplode_outer(pairs).alias("run", "x")).where("x.run is not null")

    def level(run: str) -> Column:
        return F.substring_index(run, "\x02", 1).cast("int")

    def content(run: str) -> Column:
        return F.substring_index(F.substring_index(run, "\x02", -1), "\x04", 1)

    def parts(text: Column) -> Column:
        """The whole text, and each paragraph."""
        return F.array_distinct(F.transform(F.concat(F.array(text), F.split(text, "\x03+")), _words))

    runs = runs.select(
        "message_id",
        "run",
        level("x.run").alias("level"),
        F.posexplode_outer(parts(content("x.run"))).alias("part", "words"),
        F.when(level("x.before") == level("x.run") + 1, F.transform(parts(content("x.before")), F.md5)).alias("answered"),
    )
    runs = runs.select("message_id", "run", "level", "part", F.length("words").alias("size"), F.md5("words").alias("own"), "answered")
    ends = F.array_distinct(F.array(F.get("answered", F.lit(0)), F.get("answered", F.lit(1)), F.element_at("answered", -1)))
    ends = F.when(F.col("part") == 0, F.col("answered")).otherwise(ends)
    ends = F.filter(F.coalesce(ends, F.array(F.lit(""))), lambda x: x.isNotNull())
    alone = F.struct(F.col("own").alias("hash"), F.col("answered").isNull().cast("int").alias("fit"))
    fitting = F.transform(ends, lambda x: F.struct(F.md5(F.concat("own", x)).alias("hash"), F.lit(2).alias("fit")))
    return runs.select("message_id", "run", "level", "size", F.inline_outer(F.concat(F.array(alone), fitting)))


def _words(text: Column) -> Column:
    """Text with single spaces between its words."""
    return F.trim(F.regexp_replace(F.translate(text, "\x03", " "), r"\s+", " "))


def _places(ids: DataFrame) -> DataFrame:
    """Follow ``reply_to`` to the first message, doubling the distance in each round.

    Messages that have arrived are set aside, so long conversations do not
    make the short ones take part in every round.
    """
    reply = F.col("reply_to").isNotNull().cast("int")
    start = ids.select("message_id", "reply_to", F.coalesce("reply_to", "message_id").alias("thread_id"), reply.alias("depth"))
    arrived, going = start.where("depth = 0"), start.where("depth > 0")
    while True:
        above = arrived.union(going).select(
            F.col("message_id").alias("thread_id"), F.col("thread_id").alias("next"), F.col("depth").alias("more")
        )
        moved = going.join(above, "thread_id").select(
            "message_id", "reply_to", F.col("next").alias("thread_id"), (F.col("depth") + F.col("more")).alias("depth"), "more"
        )
        moved = stored(moved, "quotations")
        arrived = arrived.union(moved.where("more = 0").drop("more"))
        going = moved.where("more > 0").drop("more")
        if going.isEmpty():
            return arrived
