"""Run-level settings shared by the jobs: the fixed run timestamp used by the
reproducible query entry points, and the shared scratch location."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Run timestamp stamped into ``ingested_at`` / ``loaded_at`` by the query entry
# points, so that repeated runs over the same tables give identical rows.
DEFAULT_RUN_TS = _dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session with
    the setting unset (a test or a laptop) gets a fresh temporary folder.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_CONF} must name a shared folder on a cluster (master={master})"
        )
    root = tempfile.mkdtemp(prefix="retail-lake-")
    spark.conf.set(_CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_CONF = "spark.retail_lake.pyfiles"


def ship_package(spark: SparkSession) -> None:
    """Make ``retail_lake`` importable by Python workers of a local session.

    Jobs with pandas functions need the package on every executor. A cluster
    installs it (``--py-files`` or an environment); a local session started
    from a source checkout gets a zip of the package added with
    ``addPyFile``, once per session.
    """
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        import os
        import zipfile

        package = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="retail-lake-py-"), "retail_lake.zip")
        with zipfile.ZipFile(target, "w") as zf:
            for folder, _dirs, files in os.walk(package):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package)))
        spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, "1")


# Session settings these jobs are written for on a large cluster. Adaptive
# execution sizes shuffle partitions from measured map output, turns a
# sort-merge join into a broadcast only when the measured side is small, and
# splits skewed partitions; RocksDB keeps large streaming state off the heap.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_conf(spark: SparkSession) -> None:
    """Apply ``CLUSTER_CONF`` to a session on a cluster, where the user has not
    set a value."""
    if (spark.sparkContext.master or "").startswith("local"):
        return
    for key, value in CLUSTER_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
