"""Session-level helpers: where checkpoints and job outputs live.

Lineage is cut only with reliable checkpoints or written tables inside the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting (a test or a laptop run) gets a private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "orchard.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A cluster must name it in ``spark.checkpoint.dir``. A local-mode session
    without the setting gets a fresh private folder, which is then recorded
    in the session so every later job of the session shares it.
    """
    path = _conf(spark, CHECKPOINT_CONF)
    if path is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="orchard-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for the files a job writes (reports, tables, stream state).

    ``orchard.output.dir`` wins when set; otherwise the folder sits inside
    the checkpoint folder. The name carries a digest of the job's inputs so
    two inputs never share state.
    """
    root = _conf(spark, OUTPUT_CONF) or os.path.join(checkpoint_dir(spark), "outputs")
    digest = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return os.path.join(root, f"{job}-{digest}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss, unlike a local checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, *partition_by: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the checkpoint folder and read from there.

    Cuts the lineage like a checkpoint, but computes ``df`` once and lets later steps read single columns,
    or single values of the ``partition_by`` columns.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any filesystem Spark can reach (local, HDFS, object stores)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a file or folder. Only for what the caller itself made in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
