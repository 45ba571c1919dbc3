"""Session and scratch-space helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "photoz", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partition counts, join
    strategies and skewed joins are re-planned from runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master and master.startswith("local"):
        # In local mode the driver JVM is also the only executor: give it room
        # for tree-model statistics and Arrow batches.
        builder = builder.config("spark.driver.memory", os.environ.get("PHOTOZ_LOCAL_MEMORY", "12g"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either setting gets a fresh temporary
    folder; a cluster session without one is an error, because a folder on one
    machine is invisible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="photoz-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/photoz/{name}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(base, f"{name}.parquet")


BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of at most ``BATCH_BYTES``.

    A worker holds a batch of images several times over, decoded and as results, so batches sized for narrow rows
    would fill its memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting)) > BATCH_BYTES:
        spark.conf.set(setting, f"{BATCH_BYTES}b")


METHOD_BYTES = 8000


def compile_wide_rows(spark: SparkSession) -> None:
    """Keep generated methods within ``METHOD_BYTES``, the size up to which the JVM compiles them.

    Larger ones, as made for rows with dozens of columns, would be interpreted, which takes much longer.
    """
    setting = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(setting)) > METHOD_BYTES:
        spark.conf.set(setting, str(METHOD_BYTES))


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Functions run in pandas UDFs are pickled by reference to this package, so
    the executors need it.  The package is zipped once per application and
    handed to ``SparkContext.addPyFile``, which distributes it with the job.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="photoz-pkg-")
    archive = os.path.join(out_dir, "photoz.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("photoz", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
