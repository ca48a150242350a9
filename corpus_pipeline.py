"""Clean a corpus and pack it for training.

Each stage takes the documents its predecessor kept and returns a DataFrame, which is
written as Parquet and read again before the next one.  All but the last return the
columns of ``documents``.  Documents with a NULL id pass the stages that select by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.llm.decontamination import find_contamination
from catlogit.llm.near_duplicates import near_duplicate_groups
from catlogit.llm.packing import pack
from catlogit.llm.personal_data import redact_documents
from catlogit.llm.quality_classifier import classify_quality
from catlogit.llm.tables import free_name, read_table, stored, tokenizer_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or finds toxic."""
    scored = classify_quality(docs, read_table(spark, sf_dir, "labels"), toxic_col="toxic")
    return scored.where(F.col(free_name(docs, "accepted")) & ~F.col(free_name(docs, "toxic"))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row per id."""
    groups = near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id IS NULL"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts and bring the character counts up to date."""
    clean = redact_documents(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
