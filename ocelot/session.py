"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Codec of written tables: event ids are hex text, which the default codec leaves at full length.
STORED_AS = "zstd"
# Codec of written text files; Spark and most tools read it without being told.
TEXT_STORED_AS = "gzip"
# Up to this many short keys are sent to every executor, about 100 MB in memory.
FEW_KEYS = 1 << 21


def local_session(app: str = "ocelot", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, since a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ocelot-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; returns the shared folder."""
    return shared_dir(spark)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/ocelot/{label}/{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Two branches of one plan that read the same frame mostly recompute it
    (run-time exchange reuse covers only parts), so an intermediate read twice
    is written; this also cuts lineage.
    """
    path = scratch_dir(df.sparkSession, "stage")
    df.write.mode("errorifexists").option("compression", STORED_AS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_keys(keys: DataFrame) -> DataFrame:
    """Short ``keys`` written once for joins with large tables, which need no shuffle if the keys are counted to be few."""
    kept = written(keys)
    return F.broadcast(kept) if kept.count() <= FEW_KEYS else kept
