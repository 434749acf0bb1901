"""SparkSession builder with default configuration for this library's jobs."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # IRIs compress well, so scale up the file size estimates that Spark uses to choose broadcast joins.
    "spark.sql.sources.fileCompressionFactor": "4",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one set by ``spark-submit`` applies.

    Job results do not depend on these settings. Cluster-specific values, such as the number of
    shuffle partitions and ``spark.checkpoint.dir``, belong in the cluster's configuration.
    """
    builder = SparkSession.builder.appName("tripleweave").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
