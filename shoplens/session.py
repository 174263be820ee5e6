"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC days and hours, adaptive execution for
# skewed joins and small shuffles, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shoplens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Iterative jobs cut their lineage there, and streaming jobs keep their
    state and output tables below it unless given explicit paths. It is the
    configured folder itself, the same in every session, so a restarted
    stream finds its state.
    """
    return ensure_checkpoint_root(spark)


def ensure_checkpoint_root(spark: SparkSession, default: str | None = None) -> str:
    """Return the configured checkpoint folder, setting ``default`` only if none is set.

    In local mode a scratch folder serves when neither is given: one machine's
    disk is shared by all its tasks. On a cluster that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if sc.getCheckpointDir() is None:
        folder = root or default
        if not folder:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError(
                    f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
            folder = tempfile.mkdtemp(prefix="shoplens-ckpt-")
        sc.setCheckpointDir(folder)
    return root or sc.getCheckpointDir()
