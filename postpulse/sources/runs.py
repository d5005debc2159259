"""Results that are published again and again: each lands in a fresh folder, recorded when complete.

Running counts, retrained models and repeated jobs must replace what readers see without
deleting anything. Each write therefore goes to a new ``run-<UTC time>-<id>`` folder below the
output location and, once complete, is appended to a small ``_runs`` table beside it.
Readers resolve the newest recorded run; a half-written run is never recorded, so it is
never read. Earlier runs stay in place until their owner removes them.
"""

from __future__ import annotations

import datetime
import posixpath
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS = "_runs"
_RECORD = "path string, finished_at timestamp"


def new_run(base: str) -> str:
    """A fresh, time-ordered run folder below ``base``."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return posixpath.join(base.rstrip("/"), f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def record_run(spark: SparkSession, base: str, path: str) -> None:
    """Append a completed run to the ``_runs`` table of ``base``."""
    record = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("finished_at"))
    record.write.mode("append").parquet(posixpath.join(base.rstrip("/"), RUNS))


def _records(spark: SparkSession, base: str) -> DataFrame | None:
    """The recorded runs below ``base``, newest first, or none when nothing was recorded there.

    Any other failure to read the record, such as a storage error, is raised.
    """
    try:
        runs = spark.read.schema(_RECORD).parquet(posixpath.join(base.rstrip("/"), RUNS))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return runs.orderBy(F.col("finished_at").desc(), F.col("path").desc())


def latest(spark: SparkSession, base: str) -> str | None:
    """The newest recorded run below ``base``, if any."""
    records = _records(spark, base)
    newest = records.first() if records is not None else None
    return newest.path if newest else None


def recorded(spark: SparkSession, base: str) -> list[str]:
    """Every recorded run below ``base``, newest first."""
    records = _records(spark, base)
    return [row.path for row in records.collect()] if records is not None else []


def current(spark: SparkSession, base: str) -> str:
    """Where readers of ``base`` find its result: the newest recorded run, else ``base`` itself."""
    return latest(spark, base) or base


def write(spark: SparkSession, base: str, save: Callable[[str], object], replace: bool = False) -> str:
    """Let ``save`` write a result at ``base``, which must not exist yet, and return its place.

    With ``replace`` the result becomes a new run below ``base``, which takes the place of
    anything written there before.
    """
    if not replace:
        save(base)
        return base
    path = new_run(base)
    save(path)
    record_run(spark, base, path)
    return path


def write_parquet(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new run of the Parquet table at ``base``; the run's folder."""
    return write(df.sparkSession, base, df.write.parquet, replace=True)
