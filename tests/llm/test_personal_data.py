"""Personal data against Python's regular expressions; all addresses and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from catlogit.llm import personal_data as pii

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
BITS = ["a", "b.c", "@", ".", "1", "23", "+1 (", "555", "-", " ", "4111 1111 1111 1111", "é", "😀", "", "192.168.0.1", "256", "_",
        "me@b.co", "me (at) b.co", "(415) 555-2671", "+1 (415) 555-2671", " call ", "0012.001.2.3"]


def _checked(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _spans(text):
    return sorted((m.start(), k, m.end()) for k, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text or "") if _checked(kind, m[0]))


def test_strict_spans_equal_the_plain_forms(spark, odd_docs, no_docs):
    draw = random.Random(3)
    texts = ["".join(draw.choice(BITS) for _ in range(draw.randint(0, 14))) for _ in range(3000)]
    texts += [r.text for r in odd_docs.collect()] + ["1 " * 5000, "a." * 20_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = pii.find_spans(docs, pii.fit_spans(docs)).select("text", F.filter("spans", lambda s: s.strict).alias("spans")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.start, s.kind, s.end) for s in row.spans] == _spans(row.text)
    assert pii.redact_documents(no_docs).count() == 0


def test_redaction_leaves_the_rest(spark, odd_docs):
    docs = spark.createDataFrame([("Write to me@b.co or call +1 (415) 555-2671 é",), ("no data",), (None,)], "text string")
    assert [r.text for r in pii.redact_documents(docs).collect()] == ["Write to [EMAIL] or call [PHONE] é", "no data", None]
    assert pii.redact_documents(odd_docs).columns == odd_docs.columns


def test_trees_learn_a_pattern():
    counts = {bits: (0, 50) if bits >> 5 & 1 else (50, 0) for bits in range(0, 256, 3)}
    model = pii.boost(counts)
    assert all((model.score(bits) > 0) == (good > 0) for bits, (good, _) in counts.items())
