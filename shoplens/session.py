"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date logic, AQE for runtime coalescing and
# skew-join splitting (one product holds a tenth of all reviews).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Target bytes per shuffle partition: large enough to amortise task overhead, small enough to
# sort and aggregate in executor memory without heavy spilling.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int,
                           target_bytes: int = SHUFFLE_PARTITION_BYTES) -> int:
    """Shuffle partitions for jobs over ``input_bytes`` of compressed input on ``cores`` cores:
    about ``target_bytes`` per partition, never fewer than two waves of tasks. Adaptive
    execution then coalesces small partitions and splits skewed ones at run time."""
    by_size = -(-int(input_bytes) // int(target_bytes))
    return max(2 * int(cores), by_size)


def build_session(master: str | None = None, app_name: str = "shoplens",
                  shuffle_partitions: int | None = None, max_partition_bytes: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster pass ``master=None`` and let spark-submit decide; ``shuffle_partitions`` should
    then be sized so one shuffle partition holds roughly 128-256 MB of the largest table.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if max_partition_bytes:
        conf["spark.sql.files.maxPartitionBytes"] = str(max_partition_bytes)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Masters whose executors run on other machines; there a ``file:`` folder is not shared. The
# standalone and local-cluster masters are left out: they also serve machines with one mounted disk.
CLUSTER_MASTERS = ("yarn", "k8s")

# Fallback work folders of local sessions without a configured one, by application id.
_LOCAL_WORK_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    Read from ``spark.checkpoint.dir``; a cluster must name a shared (distributed) folder there.
    Only a local-mode session without the setting gets a fresh temporary folder (one per
    application), which also becomes its RDD checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    context = spark.sparkContext
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    app = context.applicationId
    if app not in _LOCAL_WORK_DIRS:
        folder = tempfile.mkdtemp(prefix="shoplens-")
        context.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
        _LOCAL_WORK_DIRS[app] = folder
    return _LOCAL_WORK_DIRS[app]


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path below the work folder for one run of one job.

    The path keeps the form of the setting, so a bare ``/shared/work`` means the cluster's default
    file system. Spark's writers create the folder when they first write to it.
    """
    base = work_dir(spark)
    if base.startswith("file:") and spark.sparkContext.master.startswith(CLUSTER_MASTERS):
        raise RuntimeError("spark.checkpoint.dir must not be a machine's own disk on a cluster")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
