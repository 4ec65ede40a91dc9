"""SparkSession setup for the CLI, and temporary config overrides."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_STATIC_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if the launcher has not set them.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has the statistics that let a scan skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Aggregations without a watermark never evict state, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Stack of values replaced by active overrides, oldest first, per (session, config key).
_saved_config_values: dict[tuple, list[str | None]] = {}
_config_lock = Lock()


def build_session(job_name: str) -> SparkSession:
    """Return the active session or create one. The launcher sets the master and resources."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(f"obsflow {job_name}")
        .config(map=_STATIC_CONFIG)
        .getOrCreate()
    )
    launcher_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULT_CONFIG.items():
        if not launcher_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a config value. If overrides overlap, the last to exit restores it."""
    key = spark._jsparkSession, name
    with _config_lock:
        _saved_config_values.setdefault(key, []).append(spark.conf.get(name, None))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _config_lock:
            if (previous_value := _saved_config_values[key].pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
            if not _saved_config_values[key]:
                del _saved_config_values[key]
