"""Exact token counts at every prefix of a text.

For byte-pair encodings the encoding of a prefix is the encoding of a shorter
prefix plus one last token.  Walking through a text, the last token is the one
vocabulary entry that ends there and may follow the token before it, so the count
at each position is one more than the count where that token starts.  The stored
counts answer "how many tokens are in the first k characters" and "how much text
fits a budget" by lookup, without encoding anything again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.tables import read_table, small_batches, tokenizer_file

#: Distinct space-led words whose counts a worker keeps; on overflow it starts anew.
CACHED_WORDS = 600_000
_SPACE = "▁"


class PrefixCounter:
    """Token counts at all prefixes under a sentencepiece BPE model."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self._score = {model.id_to_piece(i): model.get_score(i) for i in ids}
        self._longest = max(map(len, self._score))
        crossing = any(_SPACE in p.lstrip(_SPACE) for p in self._score)
        # No entry reaches over the start of a run of spaces, so those runs cut the text.
        self._parts = regex.compile(r"(?s).+" if crossing else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        self._follows: dict[tuple[str, str], bool] = {}
        self._steps: dict[str, bytes] = {}

    def _merge(self, text: str) -> list[str]:
        """Plain byte-pair merging of a short text, best score first, leftmost on ties."""
        parts, score = list(text), self._score.get
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], -np.inf)
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
        return parts

    def _may_follow(self, left: str, right: str) -> bool:
        known = self._follows.get((left, right))
        if known is None:
            if len(self._follows) > CACHED_WORDS:
                self._follows.clear()
            known = self._follows[left, right] = self._merge(left + right) == [left, right]
        return known

    def _learn(self, parts: set[str]) -> None:
        """Store the change of the token count with each further character of every part.

        In sorted order a part continues the one before it where both begin alike.
        """
        counts, last, changes, before, follows = [0], [""], array("h"), "", self._follows
        for part in sorted(parts):
            same, limit = 0, min(len(before), len(part))
            while same < limit and before[same] == part[same]:
                same += 1
            del counts[same + 1 :], last[same + 1 :], changes[same:]
            for end in range(same + 1, len(part) + 1):
                for start in range(max(0, end - self._longest), end):
                    token = part[start:end]
                    if token in self._score and (not last[start] or follows.get((last[start], token)) or self._may_follow(last[start], token)):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
                else:  # a character outside the vocabulary: one token for each of its bytes
                    counts.append(counts[-1] + len(part[end - 1].encode()))
                    last.append("")
                changes.append(counts[-1] - counts[-2])
            self._steps[part] = changes.tobytes()
            before = part

    def prefix_counts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the token counts of its first character, its first two and so on."""
        split = [self._parts.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
        new = set().union(*split).difference(self._steps)
        if len(self._steps) + len(new) > CACHED_WORDS:
            self._steps.clear()
            new = set().union(*split)
        self._learn(new)
        joined = (b"".join(map(self._steps.__getitem__, parts)) for parts in split)
        return [np.cumsum(np.frombuffer(changes, np.int16), dtype=np.int32)[1:] for changes in joined]


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of this worker, which keeps its words from one task to the next."""
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its UTF-8 size and ``prefix_tokens``.

    ``prefix_tokens[k - 1]`` is the number of tokens of the first ``k`` characters.
    NULL and empty texts have an empty array and size 0.  Rows with NULL or repeated
    ids are counted like any other.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model_path)
        for batch in small_batches(batches, "text"):
            counts = counter.prefix_counts([t or "" for t in batch.column("text").to_pylist()])
            offsets = np.concatenate([[0], np.cumsum([len(c) for c in counts])]).astype(np.int32)
            values = np.concatenate(counts) if counts else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.ListArray.from_arrays(offsets, values)],
                ["doc_id", "n_bytes", "prefix_tokens"])

    text = F.col(text_col)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), size.alias("n_bytes")).mapInArrow(
        count, f"doc_id {id_type}, n_bytes long, prefix_tokens array<int>")


def tokens_in(prefix_tokens: Column, characters: Column | int) -> Column:
    """Tokens of the first ``characters`` characters, or of the whole text if it is shorter."""
    at = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(prefix_tokens))
    return F.when(at > 0, F.get(prefix_tokens, at - 1)).otherwise(0).cast("long")


def characters_within(prefix_tokens: Column, budget: int) -> Column:
    """Length of the longest prefix that has at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0)).cast("long")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Exact token count of every document and whether it exceeds the context limit."""
    counts = prefix_token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    total = tokens_in(F.col("prefix_tokens"), F.size("prefix_tokens"))
    return counts.select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))
