"""Session helpers: a tuned SparkSession builder and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is designed around.  AQE coalesces the
# small post-aggregation shuffles and splits skewed partitions at runtime.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "termtally",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the library's default settings applied.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, checkpoints and stream state below
    it, so every executor sees them and a lost executor loses nothing.  On a
    cluster the setting must be made by whoever starts the session.  A
    single-machine session (``local`` master) without the setting gets a
    fresh temporary folder, recorded in the session so later jobs share it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that all executors can reach")
        path = tempfile.mkdtemp(prefix="termtally-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name below the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at ``spark.checkpoint.dir``.

    ``DataFrame.checkpoint()`` writes to the context's checkpoint folder,
    which is separate from the SQL setting; keep the two in step.
    """
    spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")
