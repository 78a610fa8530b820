"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, accept repeated keys in JSON objects and
    keep batches for Python small.

    Ingestion dates, run stamps and epoch conversions are defined in UTC; a
    session in another zone would shift calendar dates.  Of a repeated
    key the last value counts; else one such record would void its whole pull.
    Python workers hold several copies of a batch, and a description can have
    12 KB or more: with 500 rows, their memory does not grow with the tables.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return spark


def local_session(app: str = "jobsignal", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    return configure(
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for a cluster run over ``input_bytes`` of Bronze.

    Shuffle partitions are sized so each initial partition holds about
    ``target_partition_bytes``; adaptive execution then coalesces small ones
    and splits skewed ones.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }
