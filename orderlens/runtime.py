"""Session-level helpers: where jobs keep checkpoints and outputs, and how Python functions reach the executors.

Checkpoints go to the shared folder named by ``spark.checkpoint.dir``.  When the setting is
absent and Spark runs in local mode (tests, a laptop), a fresh temporary folder is used; on a
cluster the setting is required, because a machine-local folder would not survive a lost
executor.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output root for job sinks; defaults to a folder beside the checkpoints.
OUTPUT_DIR_CONF = "spark.orderlens.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up in local mode when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="orderlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable folder of a job over one input: ``<root>/<job>[/<digest of the input folder>]``.

    The root is ``spark.orderlens.output.dir`` when set, else an ``outputs`` folder next to the
    checkpoints.  Streams keep their output and progress here, so a rerun resumes."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "outputs")
    parts = [root, job]
    if source is not None:
        parts.append(hashlib.sha1(qualified(spark, source).encode()).hexdigest()[:12])
    return "/".join(p.rstrip("/") for p in parts)


def _file_system(spark: SparkSession, folder: str):
    """The file system of a folder as Spark sees it, and the folder's path there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder's full address, the same from any working directory."""
    fs, path = _file_system(spark, folder)
    return fs.makeQualified(path).toString()


def _folders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the sub-folders that start with ``prefix``, in order."""
    fs, path = _file_system(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def _run_time(name: str) -> datetime:
    stamp = name.removeprefix("run-").split("-")[0]
    return datetime.strptime(stamp if "." in stamp else f"{stamp}.0", "%Y%m%dT%H%M%S.%f").replace(tzinfo=UTC)


def output_dir(spark: SparkSession, job: str, source: str | None = None, out: str | None = None) -> str:
    """A new folder for one run of a batch job, inside ``out`` or else ``job_dir``.

    Runs are named by start time, each later than all before it.  Nothing is overwritten or deleted:
    the newest finished run (``latest_finished``) holds the current output."""
    base = (out or job_dir(spark, job, source)).rstrip("/")
    now = max([datetime.now(UTC), *(_run_time(name) + timedelta(microseconds=1) for name in _folders(spark, base, "run-")[-1:])])
    return f"{base}/run-{now:%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def finished(spark: SparkSession, folder: str, prefix: str = "run-", table: str = "") -> Iterator[str]:
    """The sub-folders starting with ``prefix`` whose write finished, newest first.  Where a run writes
    several tables, ``table`` names the last one."""
    fs, path = _file_system(spark, folder)
    for name in reversed(_folders(spark, folder, prefix)):
        run = f"{folder.rstrip('/')}/{name}"
        if fs.exists(_file_system(spark, f"{run}/{table}/_SUCCESS" if table else f"{run}/_SUCCESS")[1]):
            yield run


def latest_finished(spark: SparkSession, folder: str, prefix: str = "run-", table: str = "") -> str | None:
    """The newest finished run of a folder (see ``finished``)."""
    return next(finished(spark, folder, prefix, table), None)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and return a DataFrame that
    reads it back.

    Later actions start from the written table (with column pruning and filter pushdown), and a
    lost executor does not force the plan below it to run again.  Unlike an RDD checkpoint,
    which runs the plan once to count and again to save, the plan runs once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def with_dense_index(df: DataFrame, order_by: list[str], name: str = "idx") -> tuple[DataFrame, int]:
    """Number the rows of a dimension 0..n-1 in ``order_by`` order and return (df, n).

    Used to draw a uniformly random dimension row by an equi-join on ``pmod(hash, n)``.  A
    distributed sort with per-partition offsets numbers the rows, so no task holds the table."""
    from orderlens.operators.combine import positions

    numbered = positions(df, [F.col(c) for c in order_by], "_position")
    indexed = numbered.withColumn(name, F.col("_position") - 1).drop("_position")
    return indexed, indexed.count()


_shipped: set[str] = set()


def map_arrow(df: DataFrame, run, schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions of this package.  Spark sends such functions by name, so the
    package goes to the executors' Python once per application."""
    sc = df.sparkSession.sparkContext
    if sc.applicationId not in _shipped:
        root = os.path.dirname(os.path.abspath(__file__))
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='orderlens-package-')}/orderlens", "zip",
                                      os.path.dirname(root), os.path.basename(root))
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)
    return df.mapInArrow(run, schema)
