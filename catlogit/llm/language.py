"""Language identification in two steps: the family first, then the language within it.

Texts are described by the frequencies of hashed letter sequences.  Linear support
vector machines decide between families one against another, and again one against
another between the languages of the winning family, which are much harder to tell apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.tables import read_table, small_batches, text_buffers

#: Families of languages that are easily confused; any other language is its own family.
FAMILIES = {
    "germanic": ["de", "nl", "en", "af", "da", "sv", "no", "nb", "nn", "is"],
    "romance": ["fr", "es", "it", "pt", "ca", "gl", "ro", "oc"],
    "slavic": ["ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"],
    "indic": ["hi", "mr", "ne", "sa"],
    "turkic": ["tr", "az", "kk", "ky", "uz"],
    "malayic": ["id", "ms"],
}
_FAMILY = {lang: family for family, langs in FAMILIES.items() for lang in langs}
_SLOTS = 1 << 12
_LETTER = regex.compile(r"\p{L}")

#: Bytes as the sequences see them: upper case lowered, all that is no letter a space.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash slot of the three bytes that end at each position, and the texts' offsets.

    Each text is read as if two spaces stood before it.
    """
    data, offsets = text_buffers(texts)
    folded = _FOLD[data]
    before, second = np.roll(folded, 1), np.roll(folded, 2)
    starts = offsets[:-1][offsets[:-1] < len(data)]
    before[starts] = 32
    second[starts] = 32
    second[np.minimum(starts + 1, len(data) - 1)] = 32
    code = folded | before << 8 | second << 16
    slots = (code * np.uint32(2654435761)) >> np.uint32(20)
    slots[(folded == 32) & (before == 32)] = 0
    return slots, offsets


def frequencies(texts: pa.Array) -> np.ndarray:
    """Share of each hash slot in every text; slot 0 holds runs without letters and does not count."""
    slots, offsets = _sequences(texts)
    out = np.zeros((len(texts), _SLOTS), np.float32)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        out[i] = np.bincount(slots[a:b], minlength=_SLOTS)
    out[:, 0] = 0
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def _machine(x: np.ndarray, sign: np.ndarray, strength: float = 1e-4, steps: int = 60) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last one is the bias."""
    x = np.hstack([x, np.full((len(x), 1), 0.05, np.float32)])
    balance = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    for _ in range(steps):  # Newton steps on the rows within the margin, each solved by conjugate gradients
        gap = 1 - sign * (x @ w)
        inside = gap > 0
        xs, bs = x[inside], balance[inside]
        slope = strength * w - xs.T @ (bs * sign[inside] * gap[inside])
        if np.abs(slope).max() < 1e-6:
            break
        step, rest = np.zeros_like(w), -slope
        way, size = rest.copy(), rest @ rest
        for _ in range(20):
            curved = strength * way + xs.T @ (bs * (xs @ way))
            move = size / (way @ curved)
            step += move * way
            rest -= move * curved
            size, before = rest @ rest, size
            if size < 1e-14:
                break
            way = rest + size / before * way
        w += step
    return w


def _duels(x: np.ndarray, names: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
    return {(a, b): _machine(x[rows], np.where(names[rows] == a, 1, -1).astype(np.float32))
            for a, b in combinations(sorted(set(names)), 2) for rows in [np.flatnonzero((names == a) | (names == b))]}


def _winner(names: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the name that wins most duels, and the smallest margin of its duels; margins settle ties."""
    if len(names) == 1:
        return np.zeros(n, int), np.full(n, np.inf)
    won, least = np.zeros((n, len(names))), np.full((n, len(names)), np.inf)
    for i, a in enumerate(names):
        for b in names:
            if a != b:
                margin = margins[a, b] if (a, b) in margins else -margins[b, a]
                won[:, i] += (margin > 0) + 1e-3 * np.tanh(margin)
                least[:, i] = np.minimum(least[:, i], margin)
    best = won.argmax(axis=1)
    return best, least[np.arange(n), best]


class LanguageModel:
    """Families, their languages and the weights of all duels."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        families = np.array([_FAMILY.get(lang, lang) for lang in langs], dtype=object)
        self.families = {f: sorted(set(langs[families == f])) for f in sorted(set(families))}
        duels = {("", *pair): w for pair, w in _duels(x, families).items()}
        for family in self.families:
            rows = families == family
            duels |= {(family, *pair): w for pair, w in _duels(x[rows], langs[rows]).items()}
        self.keys = list(duels)
        self.weights = np.array([duels[k] for k in self.keys], np.float32).reshape(len(self.keys), _SLOTS + 1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of every text, read to its end."""
        slots, offsets = _sequences(texts)
        counted = np.append(0, np.cumsum(slots > 0))[offsets]
        length = np.maximum(np.diff(counted), 1)
        margins: dict[str, dict[tuple[str, str], np.ndarray]] = {}
        for (family, a, b), w in zip(self.keys, self.weights):
            table = w[:-1].astype(float)
            table[0] = 0
            sums = np.diff(np.append(0, np.cumsum(table[slots]))[offsets])
            margins.setdefault(family, {})[a, b] = sums / length + 0.05 * w[-1]
        names = list(self.families)
        family, sure = _winner(names, margins.get("", {}), len(texts))
        langs = np.empty(len(texts), object)
        for i, name in enumerate(names):
            rows = family == i
            inner, margin = _winner(self.families[name], margins.get(name, {}), len(texts))
            langs[rows] = np.array(self.families[name], object)[inner[rows]]
            sure[rows] = np.minimum(sure[rows], margin[rows])
        return langs.tolist(), 1 / (1 + np.exp(-np.clip(4 * sure, -30, 30)))


def identify_languages(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 800, in_all: int = 6000) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``.

    Learns from the texts and languages of ``examples``: about ``per_language`` rows of each
    language and ``in_all`` together, those with the smallest hashes of their ids.  Texts without a letter,
    and all texts if there are no examples, are ``und`` with score 0.  Repeated rows and
    NULL ids are predicted like any other.
    """
    rows = examples.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    order = F.xxhash64(F.col(id_col).cast("string"))
    counts = dict(rows.groupBy(lang_col).count().collect())
    wanted = min(per_language, in_all // max(1, len(counts)))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, wanted / n)))) if counts else F.lit(None)
    part = F.pmod(order, F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(part <= share[F.col(lang_col)]) if counts else rows
    sample = sample.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            x = frequencies(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([r.tobytes() for r in x], pa.binary())], ["lang", "x"])

    seen = sample.mapInArrow(describe, "lang string, x binary").toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    model = None
    if len(seen):
        x = np.frombuffer(b"".join(seen.column("x").to_pylist()), np.float32).reshape(-1, _SLOTS)
        model = LanguageModel(x, np.array(seen.column("lang").to_pylist(), object))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text")
            letters = np.array([t is not None and _LETTER.search(t) is not None for t in texts.to_pylist()], bool)
            langs, scores = model.predict(texts) if model else (["und"] * len(batch), np.zeros(len(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([a if b else "und" for a, b in zip(langs, letters)], pa.string()), pa.array(np.where(letters, scores, 0.0))],
                ["doc_id", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, docs.where(~held))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
