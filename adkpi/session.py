"""Where jobs write: a shared folder named by the cluster.

Jobs that write (the stored table, quarantine tables, stream outputs and
their checkpoints) put their data under the folder that the cluster names
in ``spark.checkpoint.dir``, which every executor can reach.  On a local
master without that setting a fresh temporary folder is used, which is only
meant for tests and laptops.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def workspace_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adkpi-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a job."""
    return os.path.join(workspace_dir(spark), "adkpi", f"{label}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` ran to its end (dynamic overwrites leave no such sign)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def mark_written(spark: SparkSession, path: str) -> None:
    """Leave a mark at ``path`` that ``is_written`` finds."""
    spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").json(path)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling job has just written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def list_dir_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return set()
    return {st.getPath().getName() for st in fs.listStatus(hpath)}
