"""Session-level settings the jobs read, and where jobs keep their outputs.

Jobs never create a session; they take the one they are given. Durable
outputs and lineage cuts go under the shared folder named by
``spark.checkpoint.dir`` so that they survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.carepath."


def conf_int(spark: SparkSession, name: str, default: int) -> int:
    value = spark.conf.get(CONF_PREFIX + name, None)
    return int(value) if value not in (None, "") else default


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When the session names none and runs in local mode, a fresh temporary
    folder is created and set; on a cluster the folder must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="carepath-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/carepath/{job}/{uuid.uuid4().hex}"


def discard_run(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`run_dir` named in the same run, once nothing reads it any more."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)

