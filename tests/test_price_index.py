"""The repeat-sale index against a plain least-squares fit; all sales are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from hanok.operators.price_index import repeat_sale_index, repeat_sales

SALE = "CGG_NM string, BLDG_NM string, BLDG_USG string, FLR int, ARCH_AREA float, CTRT_DAY date, THING_AMT int"


def plain_index(sales):
    homes = {}
    for sale in sales:
        if all(v is not None for v in sale) and sale[6] > 0 and sale[1].strip(" "):
            homes.setdefault(sale[:5], []).append((sale[5], sale[6]))
    pairs = {}
    for home, sold in homes.items():
        sold.sort()
        for (day, price), (next_day, next_price) in zip(sold, sold[1:]):
            if day.year != next_day.year:
                pairs.setdefault(home[2], []).append((day.year, next_day.year, np.log(next_price / price)))
    found = {}
    for use, own in pairs.items():
        base = max(b for _, b, _ in own)
        linked = {base}
        for _ in own:
            linked |= {y for a, b, _ in own if {a, b} & linked for y in (a, b)}
        years = sorted(linked - {base})
        rows = [(a, b, r) for a, b, r in own if a in linked]
        matrix = np.array([[(y == b) - (y == a) for y in years] for a, b, _ in rows], dtype=float)
        levels = np.linalg.lstsq(matrix, np.array([r for *_, r in rows]), rcond=None)[0]
        for year, level in [*zip(years, levels), (base, 0.0)]:
            found[use, year] = (100 * np.exp(level), sum(year in (a, b) for a, b, _ in own))
    return found


def test_index_equals_a_plain_fit(spark):
    rng = random.Random(4)
    sales = set()
    for i in range(400):
        home = ("A", f"B{rng.randrange(30)}", rng.choice("xyz"), rng.randrange(2), float(rng.randrange(2)))
        sales.add((*home, dt.date(rng.randint(2015, 2022), rng.randint(1, 12), i % 28 + 1), rng.randint(50, 500)))
    sales = list({(*s[:5], s[5]): s for s in sales}.values())
    # Years that no pair links to the latest, a use without pairs, and rows that take no part.
    sales += [("A", "C", "w", 1, 1.0, dt.date(y, 1, 1), p) for y, p in ((2001, 10), (2002, 20))]
    sales += [("A", "D", "w", 1, 1.0, dt.date(y, 1, 1), p) for y, p in ((2010, 10), (2011, 30), (2011, 40))][:2]
    sales += [("A", "E", "v", 1, 1.0, dt.date(2010, m, 1), 10) for m in (1, 2)]
    sales += [("A", " ", "v", 1, 1.0, dt.date(y, 1, 1), 10) for y in (2010, 2011)]
    sales += [(None, "E", "v", 1, 1.0, dt.date(2011, 1, 1), 10), ("A", "E", "v", 1, 1.0, dt.date(2012, 1, 1), 0), ("A", "E", "v", 1, 1.0, None, 5)]
    clean = spark.createDataFrame(sales, SALE)
    found = {(r["BLDG_USG"], r["contract_year"]): (r["price_index"], r["pairs"]) for r in repeat_sale_index(repeat_sales(clean)).collect()}
    expected = plain_index(sales)
    assert found.keys() == expected.keys() and len(found) > 20
    assert ("w", 2011) in found and ("w", 2001) not in found
    for key, (index, pairs) in expected.items():
        assert found[key] == (pytest.approx(index, rel=1e-9), pairs)
