"""Where the named queries keep the tables and models their jobs write.

Jobs write below the shared folder the cluster names in ``spark.checkpoint.dir`` (or the
session's checkpoint directory), one folder per library version, job and input folder.
Every run of a batch job gets a folder of its own, and a stream resumes only from progress
that the same code saved. A local session with neither set gets a fresh temporary
folder, set as its checkpoint directory; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from postpulse import __version__


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a temporary one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="postpulse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A folder for one run of ``job``, which doesn't exist yet."""
    return posixpath.join(job_dir(spark, job, tables_dir), uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Output folder of ``job`` run over the tables in ``tables_dir``."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "postpulse", __version__, job, digest)


def stored(df: DataFrame, job: str, tables_dir: str) -> DataFrame:
    """``df`` as a table in the shared job folder, so that later steps neither compute it again nor lose it."""
    path = new_job_dir(df.sparkSession, job, tables_dir)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
