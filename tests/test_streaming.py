import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from photoz.plans import requests as R
from photoz.streaming import requests as SR


def test_stream_restart_equals_batch(spark, sf01):
    table = pq.read_table(os.path.join(sf01, "requests.parquet"))
    n = table.num_rows
    src = tempfile.mkdtemp(prefix="photoz-stream-src-")
    out = tempfile.mkdtemp(prefix="photoz-stream-out-")
    chunks = [table.slice(0, n // 3), table.slice(n // 3, n // 3)]
    for i, c in enumerate(chunks):
        pq.write_table(c, os.path.join(src, f"part-{i}.parquet"))
    first = R.request_stream_validation(spark, sf01, out_path=out, source=src).count()
    assert 0 < first <= 2 * (n // 3)
    # after the stop: the rest of the input, plus a retry of an already emitted request
    rest = table.slice(2 * (n // 3))
    pq.write_table(rest, os.path.join(src, "part-2.parquet"))
    pq.write_table(table.slice(0, 1), os.path.join(src, "part-3.parquet"))
    streamed = R.request_stream_validation(spark, sf01, out_path=out, source=src).toPandas()
    batch = R.validate_requests(spark, sf01).toPandas()
    assert streamed["request_id"].is_unique
    s = streamed.sort_values("request_id").reset_index(drop=True)
    b = batch.sort_values("request_id").reset_index(drop=True)
    assert s.equals(b)
    quarantined = len([p for p in os.listdir(os.path.join(out, "quarantine")) if p.startswith("batch_id=")])
    assert quarantined >= 1


def test_stream_equals_batch_on_odd_rows(spark, odd):
    s = R.request_stream_validation(spark, odd).toPandas().sort_values("request_id").reset_index(drop=True)
    b = R.validate_requests(spark, odd).toPandas().sort_values("request_id").reset_index(drop=True)
    assert s.equals(b)


def test_traffic_counts_once_in_any_order(spark, sf01):
    """Shuffled rows in several files, a stop, retries after it, and a restart give the counts of one batch."""
    table = pq.read_table(os.path.join(sf01, "requests.parquet"))
    shuffled = table.take(np.random.default_rng(2).permutation(table.num_rows))
    half = table.num_rows // 2
    src, out = (tempfile.mkdtemp(prefix="photoz-traffic-") for _ in range(2))
    pq.write_table(shuffled.slice(0, half // 2), os.path.join(src, "a.parquet"))
    pq.write_table(shuffled.slice(half // 2, half - half // 2), os.path.join(src, "b.parquet"))
    first = R.request_traffic_stream(spark, sf01, out_path=out, source=src).toPandas()
    assert first["n"].sum() == len(set(shuffled["request_id"].to_pylist()[:half]))
    pq.write_table(shuffled.slice(half), os.path.join(src, "c.parquet"))
    pq.write_table(shuffled.slice(0, half), os.path.join(src, "d.parquet"))
    R.request_traffic_stream(spark, sf01, out_path=out, source=src)
    again = R.request_traffic_stream(spark, sf01, out_path=out, source=src)

    want = {}
    outcomes = {r["request_id"]: r["route"] or r["error"] for r in R.validate_requests(spark, sf01).collect()}
    for r in {r["request_id"]: r for r in table.select(["request_id", "received_at", "sent_at"]).to_pylist()}.values():
        key = (r["sent_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None), outcomes[r["request_id"]])
        n, delay = want.get(key, (0, -float("inf")))
        want[key] = (n + 1, max(delay, (r["received_at"] - r["sent_at"]).total_seconds()))
    got = {(r["hour"].to_pydatetime(), r["outcome"]): (r["n"], r["max_delay_s"]) for r in again.toPandas().to_dict("records")}
    assert got == want


def test_the_task_that_writes_counts_does_not_hold_all_state(spark, tmp_path):
    """The current counts reach their writer through a shuffle of their own."""
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.range(20).repartition(2).write.parquet(source)
    counts = spark.readStream.schema("id long").parquet(source).groupBy((F.col("id") % 3).alias("k")).count()
    query = SR.keep_current(counts, out, f"{out}/_checkpoint")
    query.awaitTermination()
    assert sorted(map(tuple, SR.read_current(spark, out, counts.schema).collect())) == [(0, 7), (1, 7), (2, 6)]
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert len([s for s in stages if s and s.numTasks == int(spark.conf.get("spark.sql.shuffle.partitions"))]) == 1
