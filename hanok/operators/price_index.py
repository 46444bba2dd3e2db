"""A price index from homes sold more than once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOME = ("CGG_NM", "BLDG_NM", "BLDG_USG", "FLR", "ARCH_AREA")


def repeat_sales(clean: DataFrame) -> DataFrame:
    """Consecutive sales of one home in different years, counted per building use and pair of years.

    Returns ``BLDG_USG``, ``earlier``, ``later`` (contract years), ``n`` pairs and
    ``growth``, the sum of their log price ratios.  A home has one row per day at most, so its window is small.
    """
    known = " AND ".join(f"{c} IS NOT NULL" for c in (*HOME, "CTRT_DAY"))
    sold = clean.where(f"{known} AND THING_AMT > 0 AND trim(BLDG_NM) != ''")
    before = Window.partitionBy(*HOME).orderBy("CTRT_DAY")
    pairs = sold.select(
        "BLDG_USG",
        F.year(F.lag("CTRT_DAY").over(before)).alias("earlier"),
        F.year("CTRT_DAY").alias("later"),
        (F.log("THING_AMT") - F.log(F.lag("THING_AMT").over(before))).alias("ratio"),
    )
    pairs = pairs.where("earlier != later")
    return pairs.groupBy("BLDG_USG", "earlier", "later").agg(F.count("*").alias("n"), F.sum("ratio").alias("growth"))


def repeat_sale_index(pairs: DataFrame) -> DataFrame:
    """Yearly ``price_index`` per building use, 100 in the latest year of any pair.

    The yearly levels are those that come closest to all pairs' log price
    ratios (least squares).  Years that no chain of pairs links to the latest
    are left out.  ``pairs`` counts those that start or end in the year.  A use's
    rows are one per two years, so each is solved as a small system of its own.
    """

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        years, places = np.unique(rows[["earlier", "later"]], return_inverse=True)
        a, b = places.reshape(-1, 2).T
        n, growth = rows["n"].to_numpy(), rows["growth"].to_numpy()
        linked = np.arange(len(years)) == len(years) - 1
        for _ in years:
            linked[a[linked[b]]] = True
            linked[b[linked[a]]] = True
        balance, right, count = np.zeros((len(years), len(years))), np.zeros(len(years)), np.zeros(len(years), dtype=np.int64)
        for one, other, sign in ((a, b, -1.0), (b, a, 1.0)):
            np.add.at(balance, (one, one), n)
            np.add.at(balance, (one, other), -n)
            np.add.at(right, one, sign * growth)
            np.add.at(count, one, n)
        free = np.flatnonzero(linked)[:-1]
        level = np.zeros(len(years))
        level[free] = np.linalg.solve(balance[np.ix_(free, free)], right[free])
        found = {"BLDG_USG": rows["BLDG_USG"].iloc[0], "contract_year": years, "price_index": 100 * np.exp(level), "pairs": count}
        return pd.DataFrame(found)[linked]

    return pairs.groupBy("BLDG_USG").applyInPandas(
        solve, "BLDG_USG string, contract_year int, price_index double, pairs long"
    )
