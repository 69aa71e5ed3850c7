"""SparkSession configuration tuned for iterative graph jobs. The library itself works with any session."""

from pyspark.sql import SparkSession

ITERATIVE_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed partitions and prefer shuffled hash joins to sort-merge joins when partitions are small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Nearly every aggregation has a group per vertex, far more than the small first-level hash map can hold.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Iterative jobs resubmit the same few stages, so reuse their generated code and keep plan descriptions short.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB so that streaming state larger than executor memory is kept on local disk.
CLUSTER_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_CONFIG = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.buffer.pageSize": "4m",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:InitialRAMPercentage=12 -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
}


def build_session(
    cores: int | str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a local session with `cores` cores, or use the `spark-submit` master if `cores` is omitted."""
    builder = SparkSession.builder.appName("knotwork").config(map=ITERATIVE_CONFIG)
    if cores is None:
        builder = builder.config(map=CLUSTER_CONFIG)
    else:
        builder = builder.master(f"local[{cores}]").config(map=LOCAL_CONFIG)
    return builder.config(map=settings or {}).getOrCreate()
