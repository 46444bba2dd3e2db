"""Mixing of sources by temperature, within a token budget.

Each source's share of tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are) and normalised.  The exponent is found by bisection:
the largest mixing that meets a target entropy or keeps within a repetition
limit.  The weights are then realised by passes over each source: a pass takes
the source's blocks in an order of its own, and the last pass ends where the
source's part of the budget is used up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hanok.llm.tables import stored
from hanok.llm.token_counts import count_tokens

#: Exponents tried in one Spark job: four halvings of the interval at a time.
_STEPS = 16
_ROUNDS = 6


@dataclass(frozen=True)
class Temperature:
    """Exponent of the shares, and the tokens that a source as large as the largest gets."""

    exponent: float
    largest: int
    tokens: float


def find_temperature(
    sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None, budget: float | None = None
) -> Temperature:
    """Bisect the exponent for a table of ``tokens`` per source.

    With ``max_repeats``, the result is the smallest exponent at which no source
    is passed over more often; with ``entropy`` (in nats), the smallest at which
    the weights' entropy is no higher.  If even exponent 1 does not meet the
    limit, the result is 1.  Without a ``budget``, the largest source is passed
    over once.  The driver receives a few sums per job, however many sources there are.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    largest, smallest = sources.agg(F.max("tokens"), F.min("tokens")).first()
    if largest is None:
        return Temperature(1.0, 1, 0.0)
    share = F.col("tokens") / F.lit(float(largest))

    def measured(exponents: list[float]) -> list[tuple[float, float]]:
        raised = [F.pow(share, F.lit(a)) for a in exponents]
        sums = sources.agg(*[F.sum(r) for r in raised], *[F.sum(r * F.log(r)) for r in raised]).first()
        return list(zip(sums[: len(exponents)], sums[len(exponents) :]))

    def meets(exponent: float, total: float, logs: float) -> bool:
        if entropy is not None:
            return math.log(total) - logs / total <= entropy
        tokens = float(largest) * total if budget is None else budget
        return tokens / (total * largest) * (smallest / largest) ** (exponent - 1) <= max_repeats * (1 + 1e-9)

    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        tried = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        good = [meets(a, *sums) for a, sums in zip(tried, measured(tried))]
        if good[0]:
            high = low
            break
        at = good.index(True) if True in good else _STEPS
        low, high = tried[at - 1], tried[at]
    total = measured([high])[0][0]
    return Temperature(high, largest, float(largest) if budget is None else budget / total)


def mix(
    documents: DataFrame,
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: float | None = None,
    block_rows: int = 20_000,
    seed: int = 0,
    n_tokens: str | None = None,
) -> DataFrame:
    """Repeat or cut sources so that their tokens follow the tempered weights.

    Returns the columns of ``documents`` with ``pass_no`` (from 0) and ``place``
    (0 to 1): how far into its source's part of the budget a row stands, so that
    ordering by ``place`` mixes the sources evenly.  Tokens are counted under the vocabulary
    of ``count_tokens``, unless ``n_tokens`` names a column that tells them; a row
    counts as one at least, also if its text is null.  Rows whose source is null
    form a source.  Without a ``budget`` every row appears at least once.  A
    pass over a source ends with the last row that fits its budget.  An empty table
    gives an empty result.  The columns ``pass_no`` and ``place`` of the input are replaced.
    """
    columns = [c for c in documents.columns if c.lower() not in ("pass_no", "place")]
    key = F.xxhash64("source").alias("_source")
    order = F.xxhash64(F.lit(seed), "doc_id").alias("_order")

    if n_tokens is None:
        counted = count_tokens(documents.select(key, order, "text"))
    else:
        counted = documents.select(key, order, F.col(n_tokens).alias("n_tokens"))
    tokens = F.greatest(F.lit(1), F.coalesce("n_tokens", F.lit(0))).cast("long").alias("_tokens")
    slim = stored(counted.select("_source", tokens, "_order"), "mixture")
    sources = slim.groupBy("_source").agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("n_rows"))
    sources = stored(sources.withColumn("_blocks", F.ceil(F.col("n_rows") / block_rows)), "mixture")
    found = find_temperature(sources, max_repeats, entropy, budget)
    quota = F.lit(found.tokens) * F.pow(F.col("tokens") / F.lit(found.largest), F.lit(found.exponent))
    sources = sources.withColumn("quota", F.round(quota, 3))

    block = F.pmod("_order", "_blocks").alias("_block")
    sizes = slim.join(sources, "_source").groupBy("_source", block).agg(F.sum("_tokens").alias("size"))
    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("tokens")).cast("int") - 1)).alias("pass_no")
    blocks = sizes.join(sources, "_source").where("quota > 0").select("*", passes)
    shuffled = Window.partitionBy("_source", "pass_no").orderBy(F.xxhash64(F.lit(seed), "pass_no", "_source", "_block"))
    before = F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("before", F.col("pass_no") * F.col("tokens") + F.coalesce(before, F.lit(0)))
    blocks = stored(blocks.where("before < quota"), "mixture")

    cut = blocks.where("before + size > quota").select("_source", "_block", "pass_no", (F.col("quota") - F.col("before")).alias("room"))
    running = F.sum("_tokens").over(Window.partitionBy("_source", "pass_no").orderBy("_order"))
    last = slim.join(sources.select("_source", "_blocks"), "_source").select("_source", block, "_order", "_tokens")
    last = last.join(cut, ["_source", "_block"]).withColumn("running", running).where("running <= room")
    last = last.groupBy("_source", "pass_no").agg(F.max("_order").alias("_last"))
    whole = F.col("before") + F.col("size") <= F.col("quota")
    plan = blocks.join(last, ["_source", "pass_no"], "left").select(
        "_source", "_block", "pass_no", (F.col("before") / F.col("quota")).alias("place"), whole.alias("_whole"), "_last"
    )
    plan = stored(plan.where("_whole OR _last IS NOT NULL"), "mixture")

    rows = documents.select(*columns, key, order).join(sources.select("_source", "_blocks"), "_source")
    rows = rows.select("*", block).join(plan, ["_source", "_block"]).where("_whole OR _order <= _last")
    return rows.select(*columns, "pass_no", "place")
