"""The most similar earlier sales of each sale."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hanok.operators.model import N_FEATURES, feature

# Sales with the same values may be compared.
ALIKE = ("CGG_NM", "BLDG_USG")
# Rows of each side that meet in one group, rows that are searched together, and distances held at a time.
GROUP_ROWS = 500_000
BLOCK = 32
DISTANCES = 4_000_000

FOUND = pa.schema(
    [
        ("row_id", pa.int64()),
        ("comparable_id", pa.int64()),
        ("comparable_day", pa.date32()),
        ("comparable_price", pa.int32()),
        ("distance", pa.float64()),
    ]
)


def comparable_sales(subjects: DataFrame, candidates: DataFrame, k: int = 5, days: int = 365) -> DataFrame:
    """For each subject, the ``k`` nearest candidates of its district and use, sold 1 to ``days`` days earlier.

    Both sides need ``row_id``, ``CTRT_DAY``, the columns ``ALIKE`` and the array
    ``features``; candidates also ``THING_AMT``.  The distance is Euclidean, each
    feature divided by its standard deviation over all candidates; features
    without any spread are left out.  Ties go to the later day, then the lower id.

    Sales meet by district, use and stretches of ``days`` days; a subject's
    earlier sales lie in two of these.  A large group is split by a hash of
    the ids on both sides, so none is held whole by a task.
    """
    spread = candidates.agg(*[F.stddev_pop(feature(i)) for i in range(N_FEATURES)]).first()
    scaled = F.array(*[feature(i) / s if s else F.lit(0.0) for i, s in enumerate(spread)]).alias("spot")
    day = F.unix_date("CTRT_DAY")
    known = " AND ".join(f"{c} IS NOT NULL" for c in (*ALIKE, "CTRT_DAY"))

    def stretch(days_ago: int) -> F.Column:
        return F.floor((day - days_ago) / days)

    stretches = F.explode(F.array_distinct(F.array(stretch(1), stretch(days)))).alias("stretch")
    wanted = subjects.where(known).select("row_id", *ALIKE, day.alias("day"), scaled, stretches)
    offered = candidates.where(known).select("row_id", *ALIKE, day.alias("day"), "THING_AMT", scaled, stretch(0).alias("stretch"))
    keys = [*ALIKE, "stretch"]

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias(name))

    split = parts(wanted, "_wanted").join(parts(offered, "_offered"), keys)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in the part of its own side that its id falls in, once for every part of the other side."""
        part = F.pmod(F.xxhash64("row_id"), F.col(own)).cast("int").alias(f"part{own}")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"part{other}")
        return rows.join(split, keys).select(*rows.columns, part, every)

    by = [*keys, "part_wanted", "part_offered"]
    near = (
        dealt(wanted, "_wanted", "_offered").groupBy(*by).cogroup(dealt(offered, "_offered", "_wanted").groupBy(*by))
        .applyInArrow(lambda a, b: _nearest(a, b, k, days), "row_id long, comparable_id long, comparable_day date, comparable_price int, distance double")
    )
    place = Window.partitionBy("row_id").orderBy("distance", F.desc("comparable_day"), "comparable_id")
    ranked = near.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select("row_id", "rank", *FOUND.names[1:])


def _nearest(subjects: pa.Table, candidates: pa.Table, k: int, days: int) -> pa.Table:
    """The ``k`` nearest candidates of each subject among those of one group.

    Both sides are cut into blocks of rows that lie close together.  A block of
    subjects looks at the candidates' blocks from the nearest on, and only at
    those that may hold a sale as near as the ``k`` that a subject has so far.
    """
    if not subjects.num_rows or not candidates.num_rows:
        return FOUND.empty_table()
    own, theirs = _places(subjects, days), _places(candidates, days)
    ids = candidates["row_id"].to_numpy()
    listed = _lowest_ids(theirs, ids, k)
    listed = listed[_packed(theirs[listed])]
    theirs, ids, asked = theirs[listed], ids[listed], _packed(own)
    day, sold = subjects["day"].to_numpy().astype("int64"), candidates["day"].to_numpy().astype("int64")[listed]
    starts = np.arange(0, len(theirs), BLOCK)
    low, high = np.minimum.reduceat(theirs, starts)[:, :-1], np.maximum.reduceat(theirs, starts)[:, :-1]
    first, last = np.minimum.reduceat(sold, starts), np.maximum.reduceat(sold, starts)
    found = []
    for start in range(0, len(asked), BLOCK):
        rows = asked[start : start + BLOCK]
        spot, today = own[rows, :-1], day[rows]
        gap = np.sqrt((np.maximum(0, np.maximum(low - spot.max(axis=0), spot.min(axis=0) - high)) ** 2).sum(axis=1))
        blocks = np.flatnonzero((first < today.max()) & (last >= today.min() - days))
        blocks = blocks[np.argsort(gap[blocks], kind="stable")]
        best, chosen = np.full((len(rows), k), np.inf), np.zeros((len(rows), k), "int64")
        at, taken = 0, 1
        while at < len(blocks):
            # Distances are rounded to 6 digits, so a block slightly farther away may still hold an equal one.
            open_ = np.flatnonzero(best[:, -1] + 1e-6 >= gap[blocks[at]])
            if not len(open_):
                break
            within = np.searchsorted(gap[blocks], best[open_, -1].max() + 1e-6, "right") - at
            taken = max(1, min(taken, within, DISTANCES // (BLOCK * len(open_))))
            near = (starts[blocks[at : at + taken], None] + np.arange(BLOCK)).ravel()
            near = near[near < len(theirs)]
            at, taken = at + taken, taken * 2
            distance = _distances(spot[open_], theirs[near])
            ago = today[open_, None] - sold[None, near]
            distance[(ago < 1) | (ago > days)] = np.inf
            one, two = np.nonzero((distance <= best[open_, -1:]) & np.isfinite(distance))
            if len(one) > k * len(open_):
                limit = np.partition(distance, min(k, len(near)) - 1, axis=1)[:, min(k, len(near)) - 1]
                nearer = distance[one, two] <= limit[one]
                one, two = one[nearer], two[nearer]
            kept, place = np.nonzero(np.isfinite(best[open_]))
            who = np.concatenate([one, kept])
            which = np.concatenate([near[two], chosen[open_[kept], place]])
            far = np.concatenate([distance[one, two], best[open_[kept], place]])
            order = np.lexsort((ids[which], -sold[which], far, who))
            who, which, far = who[order], which[order], far[order]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            who, which, far, rank = (x[rank < k] for x in (who, which, far, rank))
            best[open_[who], rank], chosen[open_[who], rank] = far, which
        who, rank = np.nonzero(np.isfinite(best))
        found.append((rows[who], listed[chosen[who, rank]], best[who, rank]))
    one, two, distance = map(np.concatenate, zip(*found))
    nearest = candidates.take(pa.array(two))
    columns = [subjects["row_id"].take(pa.array(one)), nearest["row_id"], nearest["day"].cast(pa.date32()), nearest["THING_AMT"], pa.array(distance)]
    return pa.Table.from_arrays(columns, schema=FOUND)


def _places(rows: pa.Table, days: int) -> np.ndarray:
    """Each row's scaled features, and its day on a scale on which ``days`` are about as wide as a feature."""
    spots = rows["spot"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    return np.column_stack([spots, rows["day"].to_numpy() * (4 / days)])


def _distances(places: np.ndarray, others: np.ndarray) -> np.ndarray:
    """From each place to each other one, over the columns of ``places``, rounded to 6 digits."""
    return np.sqrt(sum((places[:, None, i] - others[None, :, i]) ** 2 for i in range(places.shape[1]))).round(6)


def _lowest_ids(places: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows with the ``k`` lowest ids of each place; others are never among the ``k`` nearest."""
    order = np.lexsort((ids, *places.T))
    new = np.append(True, (places[order[1:]] != places[order[:-1]]).any(axis=1))
    rank = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return order[rank < k]


def _packed(places: np.ndarray) -> np.ndarray:
    """An order in which each ``BLOCK`` rows lie close together: halves, cut across their widest side, again and again."""
    order, size = np.arange(len(places)), BLOCK
    while size < len(order):
        size *= 2
    while size > BLOCK:
        starts, piece, there = np.arange(0, len(order), size), np.arange(len(order)) // size, places[order]
        widest = (np.maximum.reduceat(there, starts) - np.minimum.reduceat(there, starts)).argmax(axis=1)
        order = order[np.lexsort((there[np.arange(len(order)), widest[piece]], piece))]
        size //= 2
    return order
