"""Building names in questions and their spellings; all rows are made up for the tests."""

import datetime as dt
import unicodedata

from hanok.operators import names


def test_questions_get_the_longest_names_only(spark):
    sales = spark.createDataFrame(
        [(n, i, 1, 2, None, None) for i, n in enumerate(["Maple 1", "Maple 12", "Maple 12 ", "Oak", "oak", "A", "  ", "", "Oak Hill Residence West"])],
        "BLDG_NM string, deals long, min_price int, max_price int, last_day date, last_price int",
    )
    asked = [
        (1, "How much is Maple 12?"),
        (2, "Maple 1, please"),
        (3, "Oak Hill"),
        (4, "nothing here"),
        (5, ""),
        (6, "Maple 1 or Maple 12"),
        (7, None),
        (8, "Is Oak Hill Residence West near Maple 1?\n" * 300),
        (9, "How much is Maple 12?"),
    ]
    questions = spark.createDataFrame(asked, "question_id long, question string")
    found = names.question_building_sales(questions, sales).collect()
    by_question = {}
    for row in found:
        by_question.setdefault(row["question_id"], set()).add(row["BLDG_NM"])
    assert by_question == {
        1: {"Maple 12", "Maple 12 "},
        2: {"Maple 1"},
        3: {"Oak"},
        6: {"Maple 12", "Maple 12 "},
        8: {"Maple 1", "Oak Hill Residence West"},
        9: {"Maple 12", "Maple 12 "},
    }
    assert names.question_building_sales(questions, sales.limit(0)).count() == 0


def test_find_names_equals_a_plain_search(spark):
    texts = ["abcabcd", "한빛 리버뷰 1단지 시세", "aaaaaaaa", "x", "ab한빛", "한", "리버뷰 12단지 한빛"]
    wanted = ["abc", "abcabcd", "bca", "리버뷰", "한빛 리버뷰 1단지", "aaa", "aaaaaaaaa", "한", "x", "xy", "뷰 1", "12단지"]
    found = names.find_names(
        spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(n,) for n in wanted], "name string")
    )
    assert sorted(map(tuple, found.collect())) == sorted((t, n) for t in texts for n in wanted if n in t)


def test_last_sale_may_lack_a_price(spark):
    days = [dt.date(2020, 1, 1), dt.date(2021, 1, 1), None]
    rows = [("A", days[0], 5), ("A", days[1], None), ("A", days[2], 9), ("B", None, 4)]
    found = names.building_sales(spark.createDataFrame(rows, "BLDG_NM string, CTRT_DAY date, THING_AMT int"))
    assert sorted(map(tuple, found.collect())) == [("A", 3, 5, 9, days[1], None), ("B", 1, 4, 4, None, None)]


def test_spellings_of_one_name(spark):
    name = "한빛 1"
    other = unicodedata.normalize("NFD", name)
    rows = [
        (1, name, "20240101"),
        (1, name, "20240101"),  # landed twice
        (2, other, "20240101"),
        (3, f" {name} ", "20240102"),
        (4, name, "20240102"),
        (5, other, None),
        (6, name, "bad"),
        (7, "Oak", "20240101"),
        (8, "Oak", "20240101"),
        (9, "  ", "20240101"),
        (10, "", "20240101"),
        (11, None, "20240101"),
        (12, "oak", "20240101"),
    ]
    found = names.building_name_variants(spark.createDataFrame(rows, "row_id long, BLDG_NM string, CTRT_DAY string"))
    assert [tuple(r) for r in found.collect()] == [(name, 3, 6, 2)]
