"""From raw documents to token ids: reject, deduplicate, decontaminate, encode.

Every stage takes what the one before kept, and all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from staysearch.llm import byte_bpe, decontamination, jobs, line_dedup, quality, simhash
from staysearch.llm.tables import stored
from staysearch.sources.tables import read_table


def reject_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = jobs.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= quality.REJECT_BELOW)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; ``n_chars`` follows the text."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = line_dedup.drop_repeated_lines(docs, others=rest)
    return kept.select("doc_id", "text", "others.*", F.length("text").cast("long").alias("n_chars")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    copies = simhash.simhash_components(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_bpe.encode(docs, byte_bpe.ranks_file())


STAGES = [
    ("quality", reject_bad_quality),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
