"""Writing results: named records, keyed tables and quarantine tables.

A *record* is a small named result (one row, or a few rows of a report) saved as JSON, with
null fields written out so every record has the same fields. A *table* is a data-sized result
saved as Parquet; writes replace the previous version whole (``overwrite``), so a rerun over
the same input leaves the same rows and a lost executor only re-runs its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import new_folder


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def saved(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it back. What follows starts
    from files that every executor can read, whatever executors are lost. Rows that differ in the last
    columns, ``parts``, go to files of their own, so that each part can be read alone."""
    path = new_folder(df.sparkSession, name)
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def record_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def save_record(df: DataFrame, out_dir: str, name: str) -> str:
    """Save a small report as the JSON record ``<out_dir>/<name>``; returns the path.

    Reports are one row or a handful of rows, so a single output file is written.
    """
    path = record_path(out_dir, name)
    (df.coalesce(1).write.mode("overwrite")
       .option("ignoreNullFields", "false")
       .json(path))
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a result table as Parquet, replacing any previous version whole."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_keyed_table(df: DataFrame, path: str, key: str, buckets: int = 0) -> str:
    """Write a table keyed by ``key``: rows clustered by key within files so later lookups and
    joins on the key read sorted runs. With ``buckets`` the table is hash-partitioned into that
    many files first, which keeps each key in exactly one file."""
    if buckets:
        df = df.repartition(buckets, key)
    df = df.sortWithinPartitions(key)
    df.write.mode("overwrite").parquet(path)
    return path
