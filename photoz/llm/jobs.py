"""Jobs over the corpus tables of a data folder, each with the signature ``job(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from photoz.llm import (curriculum, fingerprints, hard_negatives, likelihood, lines, near_duplicates, near_vectors, neighbours,
                        packing, quality, resampling, secrets, sentencepiece)
from photoz.llm.storage import Tables
from photoz.session import ship_package, table_path

SEQUENCE_LENGTH = 2048

#: Weights over time of the sources of a mix, by turns: the heaviest give way to the others as training goes on.
#: Their averages are 5, 2 and 1, and together they always weigh 8.
SCHEDULES = ([(0, 6), (1, 4)], [(0, 1.5), (1, 2.5)], [(0, 0.5), (1, 1.5)])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(column: str = "doc_id") -> F.Column:
    """One of five folds for an id, the same wherever it is computed."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles, and the one to keep of each."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), percent=85)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93, and the one to keep of each."""
    return near_vectors.near_duplicate_vectors(read(spark, data_dir, "embeddings"), least=0.93)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled documents outside fold 0."""
    docs = read(spark, data_dir, "documents")
    weights = quality.fit_quality(docs, read(spark, data_dir, "labels").where(fold() != 0))
    scored = docs.select("doc_id", quality.quality_score(spark, weights)("text").alias("score"))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the plain patterns, a digest of their spans, and all spans."""
    found = secrets.scan_secrets(read(spark, data_dir, "documents"), ["doc_id"])
    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def likelihood_scores(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The log probability of each document, learned from the documents outside fold 1, beside a plain word count model.

    ``vocabulary`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (fold() == 1).alias("held_out"))
    return likelihood.score_documents(docs, vocabulary)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenised_pieces(read(spark, data_dir, "documents"), tokenizer, SEQUENCE_LENGTH)
    return packing.pack(packing.with_checksums(pieces), SEQUENCE_LENGTH, Tables(spark, "packed_documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of each document without the lines that an earlier document already has."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs, count="removed_lines").select("doc_id", "removed_lines", "text")


def sentencepiece_tokens(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Tokens per document with a digest of their ids, verified against the SentencePiece library and by decoding.

    Every document is decoded again; ``n_chars`` is the length of that text, which must equal the original.
    ``model`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.round_trip(read(spark, data_dir, "documents"), model)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how they compare.

    The edited version ends in the beginning of the next document instead of its
    own second half.  The last two columns tell how alike the fingerprint is to
    that of the edited text, and to that of the next document.
    """
    docs = read(spark, data_dir, "documents")
    ship_package(spark)

    def compare(ids: pa.Array, texts: pa.Array, following: pa.Array) -> pa.RecordBatch:
        own, after = texts.to_pylist(), following.to_pylist()
        edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(own, after)]
        # the next row is not the next document where a range of ids ends
        apart = [i for i, b in enumerate(after) if i + 1 == len(own) or b != own[i + 1]]
        both = fingerprints.fingerprints(pa.concat_arrays([texts, following.take(pa.array(apart, pa.int64()))]))
        prints = both[:len(own)]
        follow = np.roll(prints, -1, axis=0)
        follow[apart] = both[len(own):]
        changed = fingerprints.fingerprints(pa.array(edited, pa.string()))
        return pa.RecordBatch.from_arrays([
            ids, pa.array([len(a) for a in own], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
            pa.array([p.tobytes().hex() for p in prints]), pa.array([p.tobytes().hex() for p in changed]),
            pa.array(fingerprints.likeness(prints, changed)),
            pa.array(fingerprints.likeness(prints, follow))], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = ["long", "long", "string", "string", "string", "double", "double"]
    blocks = max(1, docs.select(F.spark_partition_id().alias("part")).agg(F.max("part")).first()[0] or 0)
    return neighbours.map_with_next(docs, compare, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)), 2 * blocks)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of each document, and at which places of the training order.

    The mix has 150% of all words.  Sources weigh 5, 2 and 1 by turns, with ``SCHEDULES``
    over time, and no document is used more than twice.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = Tables(spark, "mix").save(read(spark, data_dir, "documents").select(
        "doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")), "sized")
    schedules = {source: SCHEDULES[i % 3] for i, (source, _) in enumerate(curriculum.source_sizes(sized))}
    ordered = curriculum.training_order(curriculum.place_in_training(sized, schedules))
    return ordered.groupBy("doc_id", "size", "source_size", "target").agg(
        F.sum("taken").alias("taken"), F.array_sort(F.collect_list("place")).alias("places"))


def hard_negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five hard negatives for each of the five best positives of every hundredth embedding.

    Components count in whole 256ths.  Every seventh embedding gets the next label, so
    that some near neighbours differ in label.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, data_dir, "embeddings").where("label is not null").where(sound).select(
        "vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, "vec_id % 100 = 0", positives=5, negatives=5, percent=80)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the documents that looks most like the benchmark, drawn by importance, and every document's score."""
    draw = resampling.draw_by_importance(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), percent=5)
    return draw.select("doc_id", "n_features", "weight", "score", "rank")
