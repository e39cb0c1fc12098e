"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings the plans are written for. AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions (a
# country code can hold a large share of all case rows). Shuffle partitions
# are sized by AQE towards the advisory size, so the initial count only has
# to be high enough for the largest shuffle: roughly its bytes / 256 MB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "panelkit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). Jobs write lineage cuts, streaming checkpoints and
    default outputs below it, never to a machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/panelkit/{name}/{stamp}-{uuid.uuid4().hex[:10]}"
