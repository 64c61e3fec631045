"""Intermediate tables of one run, kept in the shared checkpoint folder.

Writing a table and reading it back cuts lineage: a lost executor costs the
tasks it held, not the steps before them. The folders are registered for
deletion when the session's JVM exits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimflags.session import job_folder
from claimflags.sources.storage import write_parquet


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under a fresh run folder and return the written table."""
    spark = df.sparkSession
    folder = job_folder(spark, name)
    write_parquet(df, folder)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def shuffle_width(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
