"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns documents with the same
columns, the last one packed token sequences.  ``run`` writes every stage's
result to the shared folder and reads it again, so a lost executor costs one
stage at most.  Empty tables pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photoz.llm import lines, near_duplicates, packing, quality, secrets
from photoz.llm.jobs import SEQUENCE_LENGTH, read
from photoz.llm.storage import Tables


def _with_text(docs: DataFrame, text: F.Column) -> DataFrame:
    """Replace the text, and its length where ``docs`` has that column."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects (a score below 0.3)."""
    weights = quality.fit_quality(docs, read(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(spark, weights)("text") >= 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier document has, and documents that have nothing else."""
    left = lines.remove_repeated_lines(docs, count="_removed_lines")
    kept = left.where("_removed_lines = 0 or trim(text) <> ''").drop("_removed_lines")
    return _with_text(kept, F.col("text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares at least 80% of its five-word shingles.

    Rows that repeat both id and text are one document, and an id with several texts is several documents.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), percent=80).select(
        F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"]
    kept = keyed.select("_row", "doc_id").distinct().join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return keyed.dropDuplicates(["_row"]).join(kept, "_row", "left_semi").drop("_row")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    whole = F.struct(*(docs[c] for c in docs.columns)).alias("document")
    found = secrets.scan_secrets(docs, [whole]).select("document.*", F.col("secrets").alias("_secrets"))
    return _with_text(found, secrets.mask_spans(F.col("text"), F.col("_secrets"))).drop("_secrets")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise with ``word_bpe_49k.json`` of the folder ``TOKENIZER_DIR``, and pack sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenised_pieces(docs, tokenizer, SEQUENCE_LENGTH)
    return packing.pack(pieces, SEQUENCE_LENGTH, Tables(spark, "pack_sequences"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    tables, docs = Tables(spark, "corpus_pipeline"), read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = tables.save(stage(spark, docs, data_dir), name)
    return docs
