"""Removed byte strings and maximal repeats against brute force."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from catlogit.llm.common_strings import maximal_repeats, remove_common_strings
from invented_texts import prose


def _cut(docs, size):
    """What is left of each document, and its number of removed runs."""
    first = {}
    for i, data in sorted(docs.items()):
        for k in range(len(data) - size + 1):
            first.setdefault(data[k:k + size], i)
    out = {}
    for i, data in docs.items():
        keep = bytearray(b"\1" * len(data))
        for k in range(len(data) - size + 1):
            if first[data[k:k + size]] < i:
                keep[k:k + size] = bytes(size)
        out[i] = bytes(c for c, k in zip(data, keep) if k), sum(not k and (not p or keep[p - 1]) for p, k in enumerate(keep))
    return out


@pytest.mark.parametrize("size, bucket_bytes", [(50, 4 << 20), (50, 3000), (20, 20_000)])
def test_strings_removed_from_odd_documents(odd_docs, no_docs, size, bucket_bytes):
    docs = odd_docs.where("doc_id IS NOT NULL")
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    expected = _cut(texts, size)
    for row in remove_common_strings(docs, size, bucket_bytes=bucket_bytes).collect():
        assert (bytes(row.kept), row.n_spans) == expected[row.doc_id]
        assert (row.n_bytes, row.n_removed) == (len(texts[row.doc_id]), len(texts[row.doc_id]) - len(row.kept))
    assert remove_common_strings(no_docs).count() == 0


def test_rows_without_an_id_come_last(odd_docs, odd_texts):
    rows = remove_common_strings(odd_docs).where(F.col("doc_id").isNull()).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in rows) == [(0, 0), (len(odd_texts[2]),) * 2]


def _maximal(docs, size):
    """Every string that cannot grow on either side without losing an occurrence, with its places."""
    found = set()
    for length in range(size, max(map(len, docs.values())) + 1):
        places = defaultdict(list)
        for i, data in docs.items():
            for k in range(len(data) - length + 1):
                places[data[k:k + length]].append((i, k))
        for own in places.values():
            if len({i for i, _ in own}) > 1:
                before = [docs[i][k - 1:k] or (i, k) for i, k in own]
                after = [docs[i][k + length:k + length + 1] or (i, k) for i, k in own]
                if len(set(before)) > 1 and len(set(after)) > 1:
                    found.add((length, tuple(sorted(own))))
    return found


@pytest.mark.parametrize("bucket_bytes", [4 << 20, 400])
def test_maximal_repeats_with_all_occurrences(spark, bucket_bytes):
    long, short = prose(1, 60), prose(2, 12)
    texts = [f"{prose(3, 9)} {long} {prose(4, 5)}", f"{long}{short}", f"x{short}y{long[:90]}z{short}", "-" * 70, "=" + "-" * 64, None, "\0" * 60, "a" + "\0" * 55, long]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = defaultdict(list)
    for r in maximal_repeats(table, bucket_bytes=bucket_bytes).collect():
        groups[r.repeat_id, r.length].append((r.doc_id, r.start))
    found = {(length, tuple(sorted(own))) for (_, length), own in groups.items()}
    assert found == _maximal({i: (t or "").encode() for i, t in enumerate(texts)}, 50)
    assert max(length for length, _ in found) >= len(long)
