"""Token counts and packed sequences against the tokenizer libraries."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from catlogit.llm import packing, token_counts
from catlogit.llm.tables import tokenizer_file

BPE, PIECES = tokenizer_file("word_bpe_49k.json"), tokenizer_file("piece_bpe_32k.model")
TEXT = st.text(alphabet=" \n\tabstheIN.,'!12éßÿÉ÷́İ日😀▁<|>", max_size=60)


COUNTER, MODEL = token_counts.PrefixCounter(PIECES), SentencePieceProcessor(model_file=PIECES)
ENCODER, TOKENIZER = packing.WordEncoder(BPE), Tokenizer.from_file(BPE)


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_every_prefix_count_is_exact(text):
    expected = [len(MODEL.encode(text[:k])) for k in range(1, len(text) + 1)]
    assert COUNTER.prefix_counts([text])[0].tolist() == expected


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_word_encoder_equals_the_tokenizer(text):
    ids = np.frombuffer(ENCODER.encode(text.encode()), "<u4").tolist()
    assert ids == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_counts_of_odd_documents(odd_docs, no_docs):
    counts = token_counts.prefix_token_counts(odd_docs, PIECES)
    whole = counts.select("doc_id", "n_bytes", token_counts.tokens_in(F.col("prefix_tokens"), 10**9).alias("n"),
                          token_counts.characters_within(F.col("prefix_tokens"), 20).alias("fits")).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    assert len(whole) == odd_docs.count()
    for row in whole:
        if row.doc_id is not None:
            text = texts[row.doc_id]
            assert (row.n_bytes, row.n) == (len(text.encode()), len(MODEL.encode(text)))
            assert len(MODEL.encode(text[: row.fits])) <= 20
    assert token_counts.prefix_token_counts(no_docs, PIECES).count() == 0


def test_pieces_restore_each_document(odd_docs, no_docs):
    rows = packing.pack(odd_docs, BPE, longest=256).where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "start"]).orderBy("doc_id", "start").collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    joined = {}
    for row in rows:
        held = joined.setdefault(row.doc_id, [])
        assert (row.start, row.length, row.offset) == (len(held), len(row.tokens), 0)
        assert row.length <= 256 and row.length & (row.length - 1) == 0 and row.bucket == row.length.bit_length() - 1
        assert row.ids_crc32 == zlib.crc32(np.array(row.tokens, "<u4").tobytes())
        held += row.tokens
    assert joined == {i: TOKENIZER.encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items()}
    sequences = packing.pack(odd_docs, BPE).select("sequence_id")
    assert sequences.count() == sequences.distinct().count()
    assert packing.pack(no_docs, BPE).count() == 0


def test_buckets_hold_equal_lengths(spark, odd_docs, tmp_path):
    packing.write_buckets(packing.pack(odd_docs, BPE), str(tmp_path / "packed"))
    for folder in os.listdir(tmp_path / "packed"):
        if folder.startswith("bucket="):
            lengths = spark.read.parquet(str(tmp_path / "packed" / folder)).select("length").distinct().collect()
            assert [r.length for r in lengths] == [1 << int(folder[7:])]
