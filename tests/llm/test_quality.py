"""Quality rules, the co-trained classifier and language identification."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from catlogit.llm import language, quality_classifier, quality_rules
from catlogit.llm.tables import read_table
from invented_texts import prose


@pytest.fixture(scope="module")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    count = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if count[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_statistics_of_odd_documents(odd_docs, no_docs):
    rows = quality_rules.judge_documents(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    assert len(rows) == odd_docs.count()
    for row in rows:
        if row.doc_id is not None:
            expected = _statistics(texts[row.doc_id])
            assert [row[c] for c in quality_rules.STATISTICS] == expected
            assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
            assert not (row.kept and row.base_failed)
    assert quality_rules.judge_documents(no_docs).count() == 0


def _shares(judged, labels, column):
    joined = judged.join(labels, "doc_id")
    return {r.quality: r.share for r in joined.groupBy("quality").agg(F.avg(F.col(column).cast("double")).alias("share")).collect()}


def test_rules_keep_good_and_reject_bad(spark, medium_dir):
    judged = quality_rules.rule_checked_documents(spark, medium_dir).where("NOT base_failed")
    shares = _shares(judged, read_table(spark, medium_dir, "labels"), "kept")
    assert shares[1] > 0.98 and shares[0] < 0.2


def test_rules_reject_junk_that_is_a_large_part_of_its_group(spark):
    # Invented texts; the junk ones carry marks after every word.
    texts = [prose(i, 60 + 7 * (i % 40)) for i in range(200)]
    texts = [t.replace(" ", "$|# ") if i % 5 < 2 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    rows = quality_rules.judge_documents(docs).collect()
    assert not any(r.base_failed for r in rows)
    assert not any(r.kept for r in rows if r.doc_id % 5 < 2)
    assert sum(r.kept for r in rows if r.doc_id % 5 >= 2) >= 118


def test_classifier_on_labels_it_did_not_see(spark, medium_dir):
    docs, labels = read_table(spark, medium_dir, "documents"), read_table(spark, medium_dir, "labels")
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(3)) == 0
    judged = quality_classifier.classify_quality(docs, labels.where(~unseen))
    shares = _shares(judged, labels.where(unseen), "accepted")
    assert shares[1] > 0.97 and shares[0] < 0.1


def test_toxic_documents_with_labels_it_did_not_see(spark):
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, large_dir, "documents"), read_table(spark, large_dir, "labels")
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(3)) == 0
    judged = quality_classifier.classify_quality(docs, labels.where(~unseen), toxic_col="toxic")
    rows = judged.select("doc_id", F.col("toxic").alias("found")).join(labels.where(unseen), "doc_id").collect()
    toxic, other = [r.found for r in rows if r.toxic == 1], [r.found for r in rows if r.toxic == 0]
    assert sum(toxic) > 0.8 * len(toxic) > 0 and sum(other) < 0.02 * len(other)


def test_views_teach_each_other_over_many_batches(spark):
    # Invented views: metadata decides; a number of the content does as well, but shows in no labelled row.
    draw = np.random.default_rng(5)
    y = draw.integers(0, 2, 3000)
    content = np.column_stack([np.ones(3000), np.where(np.arange(3000) < 400, 0, 2 * y - 1), *np.zeros((8, 3000))]).astype(float)
    flags = np.zeros((3000, 65), np.uint8)
    flags[np.arange(3000), y] = flags[:, 64] = 1
    rows = [(c.tolist(), f.tobytes()) for c, f in zip(content, np.packbits(flags, axis=1))]
    stored = spark.createDataFrame(rows[400:], "content array<double>, flags binary").repartition(7)
    known = {"label": ([content[:400], flags[:400].astype(float)], y[:400].astype(float))}
    alone, taught = (quality_classifier.co_train(known, stored, 0, rounds)["label"][0] for rounds in (0, 3))
    assert abs(alone[1]) < 1e-9 and taught[1] > 1
    weights = [np.linspace(-1, 1, 10), np.linspace(3, -3, 65)]
    parts = quality_classifier._sums_over(stored, 0, {"label": weights}, {"label": 0.1})
    whole = quality_classifier.shared_labels([content[400:], flags[400:].astype(float)], weights, 0.1)
    for k in (0, 1):
        np.testing.assert_allclose(parts["label", k], whole[k], atol=1e-8)


def test_classifier_on_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(3, 1), (None, 1), (5, None)], "doc_id long, quality int")
    scored = quality_classifier.classify_quality(odd_docs, labels)
    assert scored.columns == [*odd_docs.columns, "quality_score_", "accepted_"]
    assert scored.count() == odd_docs.count() and scored.where("quality_score_ BETWEEN 0 AND 1").count() == odd_docs.count()
    assert sorted(map(str, scored.select(*odd_docs.columns).collect())) == sorted(map(str, odd_docs.collect()))
    assert quality_classifier.classify_quality(odd_docs, labels.limit(0)).where("accepted_").count() == odd_docs.count()
    assert quality_classifier.classify_quality(no_docs, labels).count() == 0


def test_language_of_held_out_documents(spark, medium_dir):
    found = language.document_languages(spark, medium_dir).join(read_table(spark, medium_dir, "documents"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97


def test_language_of_odd_documents(odd_docs, no_docs):
    rows = language.identify_languages(odd_docs, odd_docs).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    assert len(rows) == odd_docs.count()
    for row in rows:
        if row.doc_id is not None:
            assert row.lang_pred == ("en" if any(c.isalpha() for c in texts[row.doc_id]) else "und")
    assert {r.lang_pred for r in language.identify_languages(odd_docs, no_docs).collect()} == {"und"}
    assert language.identify_languages(no_docs, odd_docs).count() == 0
