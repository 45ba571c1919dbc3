"""Shared pieces of the named jobs: table access and reference SQL loading."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ..session import compile_wide_rows, ship_package, table_path
from ..sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    compile_wide_rows(spark)
    return read_table(spark, data_dir, name)


def input_version(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """Path, size and modification time of every file of the named tables.

    Part of the key of each table that a session keeps, so that changed input
    is read anew.
    """
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files = system.listFiles(path, True) if system.exists(path) else None
        while files is not None and files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def reference_sql(name: str) -> str:
    """The DuckDB reference query shipped beside a job, by the job's name."""
    return resources.files("photoz.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("photoz.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
