"""Writing tables so that a re-run resumes instead of redoing work.

A table counts as written once Spark's commit marker ``_SUCCESS`` is in its
folder; writing again replaces a partial attempt. Jobs that write several
tables in sequence skip those already complete, so a stopped job resumes
where it stopped and never applies a step twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table write into ``path`` committed."""
    fs, hpath = _fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``build()`` to ``path`` unless already complete; read it back."""
    if not is_complete(spark, path):
        write_parquet(build(), path, partition_by)
    return spark.read.parquet(path)
