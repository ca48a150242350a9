"""Pack documents into training sequences by power-of-two decomposition.

A document of ``n`` tokens is cut into full sequences of the longest length and,
for what is left, one piece for each binary digit of its length.  Every piece is
a sequence of its own, so no sequence crosses documents and none needs padding;
pieces of one length form a bucket from which fixed-shape batches are drawn.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.tables import read_table, small_batches, tokenizer_file

END_OF_DOCUMENT = 1
#: Distinct words whose ids a worker keeps; on overflow it starts anew.
CACHED_WORDS = 700_000


def piece_lengths(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens: full ones, then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class WordEncoder(dict):
    """Token ids of words by their UTF-8 form, each encoded on its first use.

    Only for lower-casing tokenizers that never join text across white space and drop it,
    and whose pieces are contractions, runs of letters, single digits and runs of marks.
    """

    #: Words of lower-case Latin letters, digits and marks, which normalization leaves alone.
    _PLAIN = re.compile(r"[!-@\[-~ß-öø-ÿ]+")
    _PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(ord("ß"), ord("ÿ") + 1)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._PLAIN.fullmatch(text) and "<|" not in text:
            pieces = self._PIECES.findall(text)
            if not text.isascii():
                pieces = [piece.translate(self._letters) for piece in pieces]
            ids = [t.id for piece in pieces for t in self._model.tokenize(piece)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = held = array("I", ids).tobytes()
        return held

    def encode(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids of a UTF-8 text."""
        # Special tokens are told by their case, so texts with their opening keep it.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker, which keeps its words from one task to the next."""
    return WordEncoder(path)


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         longest: int = 2048, keep_tokens: bool = True) -> DataFrame:
    """One row per piece: its place in its document, its tokens and its sequence.

    Each document's ids are followed by the end-of-document id.  NULL and empty
    texts give one piece holding only that id; repeated rows and NULL ids are packed
    like any other row.  ``bucket`` is the base-two logarithm of ``length``.
    ``longest`` must be a power of two.  ``tokens`` is left out on request.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", tokens array<int>" if keep_tokens else ""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in small_batches(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            rows, starts, lengths, sums, totals, tokens = [], [], [], [], [], []
            for row, text in enumerate(texts):
                ids = encoder.encode(text) + end
                view, at, total = memoryview(ids), 0, len(ids) // 4
                for n in piece_lengths(total, longest):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(n)
                    sums.append(zlib.crc32(view[4 * at : 4 * (at + n)]))
                    totals.append(total)
                    at += n
                if keep_tokens:
                    tokens.append(ids)
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in (starts, lengths, sums, totals))]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if keep_tokens:
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(tokens), np.int32)))
                names.append("tokens")
            yield pa.RecordBatch.from_arrays(columns, names)

    cut = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pieces, schema)
    return cut.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                      F.log2("length").cast("int").alias("bucket"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write pieces into one folder per length, the form fixed-shape batches are read from."""
    pieces.write.partitionBy("bucket").parquet(path)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), keep_tokens=False)
