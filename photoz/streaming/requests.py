"""Structured Streaming jobs over scoring requests.

Requests are read as a file stream, in whatever order files come.  A retry
repeats its ``request_id``, so only the first row of each id passes.  A request
may arrive at any age, so no id is ever forgotten: the ids seen so far are kept
on disk, in the RocksDB state store, and in the checkpoint.

Each micro-batch is written by ``foreachBatch`` to two sinks, accepted and
quarantined requests, each under a ``batch_id=<n>`` folder that a replayed
batch overwrites.  With the checkpoint, a restart after a stop resumes at the
first unfinished batch, without loss and without duplicates.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file (a file stream source needs a folder or a glob)."""
    folder, name = os.path.split(path.rstrip("/"))
    stem, ext = os.path.splitext(name)
    return os.path.join(folder, f"{stem[:-1]}[{stem[-1]}]{ext}")


def request_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Requests read as a stream from a Parquet folder, or from one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()
    source = path if folder else single_file_glob(path)
    return reader.parquet(source)


def distinct_arrivals(stream: DataFrame) -> DataFrame:
    """Drop retries, however late they or their originals arrive."""
    return stream.dropDuplicates(["request_id"])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB instead of executor memory."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def write_split(batch: DataFrame, batch_id: int, out_path: str, transform) -> None:
    """Transform one micro-batch and write accepted and quarantined rows, idempotently per batch."""
    out = transform(batch).persist()
    try:
        part = f"batch_id={batch_id}"
        out.where(F.col("error").isNull()).write.mode("overwrite").parquet(f"{out_path}/accepted/{part}")
        out.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{out_path}/quarantine/{part}")
    finally:
        out.unpersist()


def start_validation(stream: DataFrame, out_path: str, checkpoint: str, transform,
                     available_now: bool = True) -> StreamingQuery:
    """Start the validate-and-route stream; ``transform`` maps raw requests to validated rows."""
    deduped = distinct_arrivals(stream)
    writer = (deduped.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_split(df, bid, out_path, transform)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(stream.sparkSession):
        return writer.start()


def read_split(spark: SparkSession, out_path: str, schema) -> DataFrame:
    """Both sinks of a validation stream, read back in batch (without the batch folder column)."""
    out = spark.createDataFrame([], schema)
    for name in ("accepted", "quarantine"):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{out_path}/{name}")
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):  # not there before the first batch
            out = out.union(spark.read.schema(schema).parquet(str(path)).select(*schema.fieldNames()))
    return out.select(*schema.fieldNames())


def keep_current(counts: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Start a stream that writes all of ``counts``, an aggregate, anew whenever input changed it.

    Each version goes to a folder of its own, which a replayed batch overwrites.
    """
    def write(version: DataFrame, batch_id: int) -> None:
        # a shuffle keeps the state in many tasks; without it the one that writes would open all of it
        version.repartition(1).write.mode("overwrite").parquet(f"{out_path}/version={batch_id}")

    with state_on_disk(counts.sparkSession):
        return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
                .trigger(availableNow=True).start())


def read_current(spark: SparkSession, out_path: str, schema) -> DataFrame:
    """The last version that was written completely; no rows before the first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{out_path}/version=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    versions = [int(f.getPath().getParent().getName().partition("=")[2]) for f in found]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_path}/version={max(versions)}")
