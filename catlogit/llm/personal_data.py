"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Generators with high recall propose spans, which may overlap.  Spans of the strict forms
that pass their check (number ranges, digit counts, card checksum) always stand.  Looser
forms (spelled-out addresses, phone numbers without a country code) are decided by boosted
trees on format and context: the trees learn which strict candidates pass their check from
everything but the check itself, and a loose span stands where its score reaches a
calibrated threshold.  Everything runs as built-in Spark expressions; training reads only
how often each combination of features occurs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.tables import free_name, read_table

KINDS = ["email", "ip", "card", "phone"]
#: Strict forms.  They start only where a run of their first characters starts or the last
#: match ended, and never give characters back, so long runs are read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?(?:\(at\)|\[at\])\x20?[a-z0-9-]{1,63}+(?:\x20?(?:\(dot\)|\[dot\]|\.)\x20?[a-z0-9-]{1,63}+){1,4}+",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}
#: What a text with digits must hold before a strict form is looked for.
_NEEDED = {"ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_IP = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$"
_CUE = r"(?i)(?:mail|phone|tel|call|fax|mobile|contact|card|visa|server|host|ip|at|to)[\x20.:=]{0,3}$"
#: Characters for private use: one marks the ends of matches and is read as the other in texts.
_MARK, _OTHER = "\ue000", "\ue001"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    if kind == "ip":
        return match.rlike(_IP)
    if kind == "card":
        return count.between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return count.between(10, 15)
    return F.lit(True)


def _features(kind: str, match: Column, before: Column, after: Column) -> Column:
    """Format and context as one bit each."""
    count = F.length(F.regexp_replace(match, "[^0-9]", ""))
    bits = [F.lit(kind == k) for k in KINDS]
    bits += [before.rlike(_CUE), before.rlike(r"[\p{L}0-9]$"), after.rlike(r"^[\p{L}0-9]"), match.rlike(r"[\x20().-]"),
             count >= 10, count.between(14, 16), match.rlike(r"([0-9])\1\1\1\1"), before.rlike(r"(?:^|\n)$")]
    return sum((F.when(b, F.lit(1 << i)).otherwise(0) for i, b in enumerate(bits[1:], 1)), F.when(bits[0], F.lit(1)).otherwise(0))


_BITS = 12


def _parts(text: Column, digits: Column, kind: str, pattern: str, strict: bool) -> Column:
    """The text cut at each match's ends, so that every second part is a match; NULL without matches."""
    if kind == "email":
        needed = F.contains(text, F.lit("@")) if strict else text.rlike(r"[(\[][Aa][Tt][)\]]")
    else:
        needed = digits & (text.rlike(_NEEDED[kind]) if strict else text.rlike(r"[0-9][\x20.-][0-9]{4}"))
    return F.when(needed, F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK))


def _starts(parts: Column) -> Column:
    """Where each part starts, in characters."""
    def step(state: Column, part: Column) -> Column:
        return F.struct((state.at + F.length(part)).alias("at"), F.concat(state.starts, F.array(state.at)).alias("starts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.when(F.size(parts) > 1, F.aggregate(parts, start, step, lambda state: state.starts))


def _spans(kind: str, strict: bool, parts: Column, starts: Column) -> Column:
    def span(i: Column) -> Column:
        match = F.get(parts, i)
        return F.struct(F.get(starts, i).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (F.get(starts, i) + F.length(match)).alias("end"),
                        F.lit(strict).alias("strict"), _valid(kind, match).alias("valid"),
                        _features(kind, match, F.right(F.get(parts, i - 1), F.lit(16)), F.left(F.get(parts, i + 1), F.lit(1))).alias("bits"))

    none = F.array().cast("array<struct<start:int,kind:int,end:int,strict:boolean,valid:boolean,bits:int>>")
    return F.when(F.size(parts) > 1, F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), span)).otherwise(none)


def with_candidates(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with all proposed spans in the array column ``name``."""
    text, digits = free_name(docs, "scanned_text"), free_name(docs, "has_digits")
    forms = [(k, p, True) for k, p in STRICT.items()] + [(k, p, False) for k, p in LOOSE.items()]
    parts = [free_name(docs, f"parts_{i}") for i in range(len(forms))]
    starts = [free_name(docs, f"starts_{i}") for i in range(len(forms))]
    # One step per stage: each text is searched once for every form.
    rows = docs.withColumn(text, F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit(_MARK), F.lit(_OTHER)))
    rows = rows.withColumn(digits, F.col(text).rlike("[0-9]"))
    rows = rows.withColumns({c: _parts(F.col(text), F.col(digits), *form) for c, form in zip(parts, forms)})
    rows = rows.withColumns({c: _starts(F.col(p)) for c, p in zip(starts, parts)})
    lists = [_spans(kind, strict, F.col(p), F.col(s)) for (kind, _, strict), p, s in zip(forms, parts, starts)]
    return rows.withColumn(name, F.concat(*lists)).drop(text, digits, *parts, *starts)


@dataclass
class SpanModel:
    """Boosted trees over feature bits, and the least score that a loose span of each kind needs."""

    trees: list[tuple[int, int, int, list[float]]] = field(default_factory=list)
    least: dict[int, float] = field(default_factory=dict)

    def score(self, bits: int) -> float:
        return sum(leaf[self._leaf(bits, a, b, c)] for a, b, c, leaf in self.trees)

    @staticmethod
    def _leaf(bits: int, a: int, b: int, c: int) -> int:
        top = bits >> a & 1
        return 2 * top + (bits >> (c if top else b) & 1)

    def column(self, bits: Column) -> Column:
        """The score as a Spark expression."""
        def has(i: int) -> Column:
            return bits.bitwiseAND(F.lit(1 << i)) != 0

        trees = [F.when(has(a), F.when(has(c), leaf[3]).otherwise(leaf[2])).otherwise(F.when(has(b), leaf[1]).otherwise(leaf[0]))
                 for a, b, c, leaf in self.trees]
        return sum(trees, F.lit(0.0))


def boost(counts: dict[int, tuple[int, int]], rounds: int = 20, rate: float = 0.3) -> SpanModel:
    """Two-level trees, each fitted to the logistic loss of those before it.

    ``counts`` maps feature bits to the numbers of candidates that passed and failed.
    """
    model = SpanModel()
    for _ in range(rounds):
        slopes = {}
        for bits, (good, bad) in counts.items():
            p = 1 / (1 + math.exp(-model.score(bits)))
            slopes[bits] = (good - p * (good + bad), p * (1 - p) * (good + bad))

        def leaf(rows: list[int]) -> tuple[float, float]:
            g, h = (sum(slopes[b][k] for b in rows) for k in (0, 1))
            return g * g / (h + 1), rate * g / (h + 1)

        def cut(rows: list[int]) -> tuple[float, int, list[float]]:
            tried = []
            for i in range(_BITS):
                low, high = leaf([b for b in rows if not b >> i & 1]), leaf([b for b in rows if b >> i & 1])
                tried.append((low[0] + high[0], -i, [low[1], high[1]]))
            gain, i, values = max(tried)
            return gain, -i, values

        best = None
        for a in range(_BITS):
            low, high = cut([b for b in slopes if not b >> a & 1]), cut([b for b in slopes if b >> a & 1])
            if best is None or low[0] + high[0] > best[0] + 1e-12:
                best = (low[0] + high[0], (a, low[1], high[1], low[2] + high[2]))
        model.trees.append(best[1])
    return model


def fit_spans(docs: DataFrame, text_col: str = "text", precision: float = 0.98) -> SpanModel:
    """Learn from all strict candidates of ``docs``.

    A kind's threshold is the lowest score above which at least ``precision`` of its
    strict candidates pass their check; without such a score no loose span stands.
    """
    spans = free_name(docs, "spans")
    # The outer form keeps Spark from filtering texts first, which would search them over again.
    rows = with_candidates(docs.select(text_col), text_col, spans).select(F.inline_outer(spans)).where("strict")
    counts = rows.groupBy("bits").agg(F.count_if("valid").alias("good"), F.count_if(~F.col("valid")).alias("bad")).collect()
    known = {r.bits: (r.good, r.bad) for r in counts}
    model = boost(known)
    for kind in range(len(KINDS)):
        good = bad = 0
        model.least[kind] = math.inf
        for score, (g, b) in sorted(((model.score(bits), n) for bits, n in known.items() if bits >> kind & 1), reverse=True):
            good, bad = good + g, bad + b
            if good >= precision * (good + bad):
                model.least[kind] = score
    return model


def find_spans(docs: DataFrame, model: SpanModel, text_col: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with the standing spans: ``start, kind, end, strict`` by start, then kind.

    Positions count characters; ends are exclusive.  NULL and empty texts have no spans.
    Loose spans that overlap a strict one are dropped.
    """
    found = free_name(docs, "candidates")
    rows = with_candidates(docs, text_col, found)
    strict = F.filter(found, lambda s: s.strict & s.valid)
    least = F.array(*(F.lit(model.least.get(k, math.inf)) for k in range(len(KINDS))))
    loose = F.filter(found, lambda s: ~s.strict & (model.column(s.bits) >= F.get(least, s.kind))
                     & ~F.exists(strict, lambda o: (o.start < s.end) & (s.start < o.end)))
    keep = F.transform(F.concat(strict, loose), lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), s.strict.alias("strict")))
    return rows.withColumn(name, F.array_sort(keep)).drop(found)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans by the first one's."""
    tags = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def step(state: Column, span: Column) -> Column:
        new = F.concat(state.out, F.substring(text, state.at + 1, span.start - state.at), F.get(tags, span.kind))
        return F.struct(F.greatest(state.at, span.end).alias("at"), F.when(span.start >= state.at, new).otherwise(state.out).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, start, step, lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind."""
    spans = free_name(docs, "spans")
    found = find_spans(docs, fit_spans(docs, text_col), text_col, spans)
    return found.withColumn(text_col, redacted(F.col(text_col), F.col(spans))).drop(spans)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_spans(docs, fit_spans(docs)).select("doc_id", "spans", F.filter("spans", lambda s: s.strict).alias("base"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")

    def count(k: int) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == k)).cast("long").alias(f"n_{KINDS[k]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
