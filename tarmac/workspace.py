"""Shared storage for materialised intermediate tables.

Long jobs cut their lineage by writing tables under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster), so
a lost executor costs one stage, not the whole plan, and a restarted job can
pick up what an earlier attempt already finished.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession, default: str | None = None) -> str:
    """The shared checkpoint folder of the session.

    The folder is read from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Only when neither is set and ``default`` is given
    is ``default`` installed as the session's checkpoint folder; this is meant
    for tests and single-machine runs.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if default is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for "
                "intermediate tables"
            )
        spark.sparkContext.setCheckpointDir(default)
        root = default
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as parquet at the new folder ``path`` and return the table read back.

    Reading the written files gives a plan without the upstream lineage and a
    partitioning that is stable across re-reads, so random splits over it are
    repeatable. An existing folder is never replaced: the write fails instead.
    """
    out = df if partitions is None else df.repartition(partitions)
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first completed ``attempt-*`` table under ``folder`` (by name), or None.

    Stages that may be retried write each try into its own attempt folder;
    a try that died half-way leaves a folder without a success marker, which
    readers skip and nothing deletes.
    """
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(root) if st.getPath().getName().startswith("attempt-")
    )
    for name in names:
        candidate = folder.rstrip("/") + "/" + name
        if path_exists(spark, candidate + "/_SUCCESS"):
            return candidate
    return None


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` into a new attempt folder under ``folder``; return its path."""
    path = folder.rstrip("/") + f"/attempt-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def stage(spark: SparkSession, folder: str, build) -> DataFrame:
    """The stored table of a stage, building and writing it on first use."""
    done = completed_attempt(spark, folder)
    if done is None:
        done = write_attempt(build(), folder)
    return spark.read.parquet(done)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create an empty success marker in ``folder``."""
    fs, root = _fs(spark, folder.rstrip("/") + "/_SUCCESS")
    fs.create(root, False).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def completed_children(spark: SparkSession, root: str) -> list[str]:
    """The completed attempt of every sub-folder of ``root`` that has one."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return []
    out = []
    for st in sorted(fs.listStatus(base), key=lambda s: s.getPath().getName()):
        if st.isDirectory() and not st.getPath().getName().startswith(("_", ".")):
            done = completed_attempt(spark, root.rstrip("/") + "/" + st.getPath().getName())
            if done is not None:
                out.append(done)
    return out


def stage_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a stage folder holds a completed attempt."""
    return completed_attempt(spark, folder) is not None
