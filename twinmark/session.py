"""Session settings and the shared work folder.

Jobs that cut lineage or publish run folders need storage every executor
can reach. That is the folder the cluster names in ``spark.checkpoint.dir``;
it is read from the session and only set here when it is unset, which is the
case for a single-machine session (tests, local runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Settings a catalog job wants: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local one if unset.

    A local folder is only chosen for a ``local`` master; on a cluster an unset
    ``spark.checkpoint.dir`` is an error, since executors could not share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="twinmark-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one job's output under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return _join(root, f"twinmark-{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new work folder and read back: a checkpoint in columns, which takes less room."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark would read it from."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of the folder ``path``, none if it does not exist; one listing, no file is opened."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return [entry.getPath().getName() for entry in found]


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text`` in one step; False, and nothing changed, if it exists.

    The text is written beside it and renamed without overwriting, as Spark does for
    its own checkpoints. Of several writers only one succeeds.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    files = draft.getFileSystem(conf)
    out = files.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    keep_existing = spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), conf).rename(draft, target, keep_existing)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        files.delete(draft, False)
        return False
    return True
