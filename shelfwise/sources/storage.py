"""Where jobs keep their own tables and streaming checkpoints.

Jobs that write (published partitions, streaming state, lineage cuts) put
their files under the shared folder the session names in
``spark.checkpoint.dir``, so they survive the loss of any executor and are
visible to all of them.  A job never picks a machine-local folder itself.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Raises if neither is set, because guessing a local path
    would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input location.

    The same job over the same inputs always maps to the same folder, so a
    rerun replaces its own output instead of adding a second copy.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/shelfwise/{job}/{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once as a Parquet table in the shared folder and return the stored rows.

    Used for intermediates that several later steps read: they are
    computed once instead of once per reader, each reader reads only the
    columns it needs, and a lost executor's share is read again from the
    files rather than recomputed.
    """
    path = f"{shared_root(df.sparkSession)}/shelfwise/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_report(spark: SparkSession, job: str, source: str, rows: list[dict], schema: str) -> None:
    """Append what a run found out about itself (errors, counts) to the job's report table."""
    fields = StructType.fromDDL(schema).fieldNames()
    table = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema)
    table.withColumn("reported_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(job_folder(spark, f"{job}-report", source))


def read_report(spark: SparkSession, job: str, source: str, schema: str) -> DataFrame:
    """The report table of a job over one input location; empty if it never ran there."""
    full = StructType.fromDDL(f"{schema}, reported_at timestamp")
    try:
        return spark.read.schema(full).parquet(job_folder(spark, f"{job}-report", source))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
