"""Prepare the documents table for training: filter, deduplicate, mix, encode.

``STAGES`` lists ``(name, function)``; each function takes ``(spark, docs, sf_dir)`` and
returns a DataFrame. ``run`` writes every stage's result as Parquet to shared storage and
reads it back as the input of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import jaccard_join, jobs, mixing, quality_rules
from ridelens.llm.text import words
from ridelens.operators.joins import join_small
from ridelens.sources.tables import read_table
from ridelens.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a rule learned from the labels table."""
    labels = read_table(spark, sf_dir, "labels").where("quality is not null")
    labelled = join_small(docs.select("doc_id", "text"), labels.select("doc_id"), "doc_id", "leftsemi")
    stats = labelled.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("stats"))
    rules = jobs.learned_rules(stats, labels)
    # All columns travel in one struct, so none can clash with the statistics.
    judged = docs.select(F.struct("*").alias("doc"), quality_rules.text_statistics(F.col("text")).alias("stats"))
    good = ~quality_rules.base_failed(F.col("stats")) & rules.keeps(F.col("stats"))
    return judged.where(good).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group sharing 80 % of five-word shingles.

    Documents are told apart by ``doc_id`` alone: rows with the same id stay or go together.
    """
    groups = jaccard_join.linked_components(docs)
    copies = materialize(groups.where("doc_id != component_id").select("doc_id"), "near-copies")
    return join_small(docs, copies, "doc_id", "leftanti")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use every document at least once and those of small sources up to twice."""
    mixed = mixing.mixed(
        docs,
        source=F.col("source"),
        keys=["doc_id"],
        tokens=F.size(words(F.col("text"))),
        max_repeats=jobs.MAX_REPEATS,
    )
    return mixed.select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded bytes per document."""
    return jobs.encoding_digests(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("source mixture", mix_to_target_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
