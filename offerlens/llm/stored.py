"""Intermediate results written once to shared storage, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the session's checkpoint folder, and read back from there."""
    return df.sparkSession.read.schema(df.schema).parquet(write(df, name))


def write(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new folder and return its path."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path


def discard(df: DataFrame, path: str) -> None:
    """Delete a folder that ``write`` made in this run and that nothing reads any more."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(conf).delete(folder, True)
