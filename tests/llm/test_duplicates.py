"""Near-duplicate groups and removed passages against brute force."""

import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from catlogit.llm import near_duplicates, repeats
from catlogit.llm.graph import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, radius):
    """Smallest id reachable over close fingerprints."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            low = min(found[a], found[b])
            if (prints[a] ^ prints[b]).bit_count() <= radius and found[a] != found[b]:
                found[a] = found[b] = low
                changed = True
    return found


def test_groups_of_odd_documents(odd_docs, no_docs):
    rows = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    prints = {r.doc_id: _fingerprint(r.text) for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    expected = _groups(prints, 4)
    for row in rows:
        if row.doc_id is not None:
            assert (int(row.fingerprint, 16), row.component_id) == (prints[row.doc_id], expected[row.doc_id])
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("tree_size", [5, 1000])
def test_links_connect_all_close_fingerprints(spark, tree_size):
    base = [xxhash.xxh64_intdigest(str(i)) for i in range(20)]
    values = {b ^ (1 << (7 * k + i) % 64) ^ (1 << (11 * k) % 64) for i, b in enumerate(base) for k in range(12)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    roots = {r.node: r.root for r in components(near_duplicates.close_links(prints, 4, tree_size=tree_size)).collect()}
    expected = _groups({v: v & (1 << 64) - 1 for v in signed}, 4)
    assert {v: roots.get(v, v) for v in signed} == expected


def _cut(docs, size):
    first = {}
    for i, words in sorted(docs.items()):
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k:k + size]), i)
    out = {}
    for i, words in docs.items():
        keep = [True] * len(words)
        for k in range(len(words) - size + 1):
            if first[tuple(words[k:k + size])] < i:
                keep[k:k + size] = [False] * size
        out[i] = " ".join(w for w, k in zip(words, keep) if k)
    return out


@pytest.mark.parametrize("size, bucket_bytes", [(13, 6 << 20), (13, 2000), (3, 20_000)])
def test_passages_of_odd_documents(odd_docs, size, bucket_bytes):
    rows = repeats.remove_repeats(odd_docs.where("doc_id IS NOT NULL"), size, bucket_bytes=bucket_bytes).collect()
    words = {r.doc_id: WORD.findall(r.text or "") for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    expected = _cut(words, size)
    for row in rows:
        assert (row.n_words, row.kept_text) == (len(words[row.doc_id]), expected[row.doc_id])
        assert row.n_removed == row.n_words - len(WORD.findall(row.kept_text))


def test_rows_without_an_id_come_last(odd_docs, no_docs, odd_texts):
    rows = repeats.remove_repeats(odd_docs).where(F.col("doc_id").isNull()).collect()
    assert sorted((r.n_words, r.n_removed) for r in rows) == [(0, 0), (len(odd_texts[2].split()),) * 2]
    assert repeats.remove_repeats(no_docs).count() == 0
