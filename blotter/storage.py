"""Where jobs keep intermediate and output data.

Jobs that cut lineage or write tables use the shared folder the session
names in ``spark.checkpoint.dir``. It is read from the session; only a
local session without one gets a fresh private folder, so tests and
single-machine runs work without set-up. A cluster session without the
setting is an error rather than a silent machine-local fallback.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


_local_root: str | None = None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables."""
    global _local_root
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CONF_KEY} must name a shared folder on a cluster")
        if _local_root is None:
            _local_root = tempfile.mkdtemp(prefix="blotter-")
        root = _local_root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    root = shared_dir(spark)
    return os.path.join(root, "blotter", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    What follows starts from the written rows, even if executors are lost.
    """
    path = os.path.join(run_dir(df.sparkSession, job), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write has finished, sorted; none if there is no ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    return sorted(folder.getName() for folder in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")))
