"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder used for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session that
    leaves it unset gets a fresh folder of its own; on a cluster an unset value
    is an error, because a machine-local folder would not survive the loss of
    the executor that wrote it.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="geomarts-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder path of the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


# Folders written by materialize() in this process and not removed yet.
_written: list[str] = []


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared folder and read it back.

    Used where several branches of a job read one expensive intermediate: the
    branches then scan compact Parquet (with pushdown and pruning) instead of
    recomputing the lineage, and the lineage is cut, so a lost executor costs
    a re-read rather than a recomputation from the raw log.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written_mark() -> int:
    """A mark to hand to ``release`` later: everything written after it can go then."""
    return len(_written)


def release(spark: SparkSession, since: int = 0, keep: int = 0) -> None:
    """Delete intermediate tables written after ``since``, but for the last ``keep``.

    Only folders that ``materialize`` created in this process are touched. Call
    it once nothing lazy reads them any more, for example after a job has
    written its result.
    """
    gone = _written[since : len(_written) - keep]
    del _written[since : len(_written) - keep]
    for path in gone:
        remove_own_folder(spark, path)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than there are cores over all of them.

    A small log can arrive as a single Parquet row group, i.e. one task, which
    would leave the per-row work (time parsing, distances to every city) on
    one core. Large inputs are read as many splits and pass unchanged, so this
    costs nothing at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (and nothing else)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
