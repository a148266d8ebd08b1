"""SparkSession setup with the default configuration that the jobs are tuned for."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Iterative jobs write one checkpoint per iteration; let Spark clean up the unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Running counts never expire, so keep streaming state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Recording a Python call site for every column makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "tallyloom") -> SparkSession:
    """Return the active session, or create one using ``DEFAULTS`` for configs not set by ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    # SparkConf only picks up spark-submit configs after the JVM gateway is initialized.
    SparkContext._ensure_initialized()
    conf = SparkConf().setAppName(app_name)
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not conf.contains(
        _SHUFFLE_PARTITIONS
    ):
        # In local mode, the default 200 shuffle partitions slow down every iteration and micro-batch.
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
