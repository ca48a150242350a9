"""Benchmark decontamination and the dated URL filter; texts, hosts and lists are made up for the test."""

import datetime as dt
import random

from invented_texts import prose
from pyspark.sql import functions as F

from catlogit.llm import decontamination, url_filter


def _day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def _vary(text, every):
    return " ".join("other" if i % every == 2 else w for i, w in enumerate(text.split()))


def test_items_are_found_also_reworded(spark, odd_docs):
    names = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(names[20 * i:20 * i + 20]) + f". The answer is {names[-1 - i]} {names[-20 - i]}.") for i in range(10)]
    docs = [(0, f"{prose(1, 90)} {items[3][1]} {prose(2, 60)}"), (1, f"{prose(3, 30)} {items[4][1].upper().replace(' ', '$ ')}"),
            (2, f"{prose(4, 70)} {_vary(items[5][1], 6)} {prose(5, 9)}"), (3, prose(6, 500)), (4, None), (5, ""), (None, items[7][1]),
            (6, " ".join(items[8][1].split()[:8])), (7, items[9][1]), (7, items[9][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")
    for at_once in (5000, 4):
        found = decontamination.find_contamination(table, benchmark, items_at_once=at_once).collect()
        assert sorted((str(r.doc_id), r.item_id) for r in found) == [("0", 3), ("1", 4), ("2", 5), ("7", 9), ("7", 9), ("None", 7)]
    assert decontamination.find_contamination(odd_docs, benchmark).count() == 0
    assert decontamination.find_contamination(table, benchmark.limit(0)).count() == 0
    assert decontamination.find_contamination(table.limit(0), benchmark).count() == 0


def test_strongly_reworded_items_are_found(spark):
    draw = random.Random(4)
    names = [f"term{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(names, k=40)) + f". It is {' '.join(draw.choices(names, k=4))}.") for i in range(100)]
    texts = []
    for i, text in items:
        words = text.split()
        for k in draw.sample(range(40), 18 + i % 3):  # 40 to 50 % of all words
            words[k] = draw.choice(names)
        texts.append((i, f"{' '.join(draw.choices(names, k=70))} {' '.join(words)} {' '.join(draw.choices(names, k=70))}"))
    found = decontamination.find_contamination(spark.createDataFrame(texts, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert all(a == b for a, b in pairs) and len(pairs) >= 95


def test_common_length():
    assert decontamination.common_length([1, 2, 3, 4, 2], [9, 2, 4, 3, 2, 1]) == 3


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    changes = spark.createDataFrame(
        [("bad.example", "spam", _day(10), "add"), ("bad.example", "spam", _day(20), "remove"), ("bad.example", "spam", _day(30), "add"),
         ("bad.example", "spam", _day(31), "add"), (".Sub.Good.example.", "adult", _day(0), "ADD"), ("gone.example", "spam", _day(5), "remove"),
         (None, "spam", _day(0), "add"), ("x.example", "spam", None, "add")], "domain string, list_name string, changed_at timestamp, action string")
    cases = [("https://bad.example/a", 9, False), ("https://bad.example/a", 10, True), ("http://user@www.BAD.example:80/x", 19, True),
             ("https://bad.example", 20, False), ("https://bad.example?x", 300, True), ("https://notbad.example", 12, False),
             ("https://good.example", 5, False), ("https://a.sub.good.example.", 5, True), ("https://gone.example", 9, False),
             ("no url", 12, False), (None, 12, False), ("https://bad.example", None, False)]
    rows = [(i, u, None if d is None else _day(d), "kept", None) for i, (u, d, _) in enumerate(cases)]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, host string, BLOCKED int")
    judged = url_filter.judge_captures(captures, changes)
    assert judged.columns == [*captures.columns, "blocked_by", "blocked_"]
    assert [r.blocked_ for r in judged.orderBy("page_id").collect()] == [c[2] for c in cases]
    assert judged.where(F.col("host") == "kept").count() == len(cases)
    assert url_filter.judge_captures(captures, changes.limit(0)).where("blocked_").count() == 0
    assert url_filter.judge_captures(captures.limit(0), changes).count() == 0
