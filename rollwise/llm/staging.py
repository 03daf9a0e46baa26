"""Intermediate tables in the shared work folder, and the document reader."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollwise.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


# Paths staged inside each open ``workspace``, the innermost last.
_workspaces: list[list[str]] = []


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Gives a function that removes the tables staged in this block so far, but for the newest.

    Call it once a step's result is staged: nothing reads what led to it any more.
    """
    made: list[str] = []

    def tidy() -> None:
        for path in made[:-1]:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
        del made[:-1]

    _workspaces.append(made)
    try:
        yield tidy
    finally:
        _workspaces.remove(made)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as parquet to shared storage and read back.

    Cuts the lineage: later steps read the files, so a lost executor costs a
    re-read and not the work before. The files live in ``spark.checkpoint.dir``,
    each run under a new name.
    """
    import uuid

    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    if _workspaces:
        _workspaces[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
