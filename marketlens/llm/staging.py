"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import marketlens
from marketlens.session import new_work_dir

_SENT_TO: set[str] = set()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    This cuts the lineage, so a lost executor costs no more than the running stage, and
    lets several readers share one computation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_python(spark: SparkSession) -> None:
    """Make a session ready for tasks that work on whole texts in Python.

    Rows go to Python a few megabytes at a time: Spark's default of 10,000 rows suits numbers,
    but with texts the JVM and the worker would hold several copies of a very large batch.
    The package itself is sent to the executors once, so they need not have it installed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    context = spark.sparkContext
    if context.applicationId not in _SENT_TO:
        package = Path(marketlens.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='marketlens-')}/marketlens", "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _SENT_TO.add(context.applicationId)
