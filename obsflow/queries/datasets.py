"""Input tables for queries.

A dataset is a directory of table snapshots, each stored as ``<name>.parquet``. A lake root is
also a valid dataset: tables without a snapshot are read from the corresponding layer.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from obsflow import schemas
from obsflow.operators.payloads import clean_observations
from obsflow.operators.reuse import materialize
from obsflow.plans.layers import Lake
from obsflow.sources import files

TABLES = {
    "poll_sites": schemas.SITES,
    "api_responses": schemas.RESPONSES,
    "topic_messages": schemas.MESSAGES,
    "bronze_log": schemas.BRONZE,
    "readings": schemas.SILVER,
    "silver_stored": schemas.SILVER,
    "gold_stored": schemas.GOLD,
    "serving_stored": schemas.SERVING,
    "staged_exports": schemas.STAGED_EXPORTS,
    "events": schemas.EVENTS,
}

_LAYERS: dict[str, Callable[[Lake], DataFrame]] = {
    "api_responses": lambda lake: lake.responses.read(),
    "topic_messages": lambda lake: lake.topic.read(),
    "bronze_log": lambda lake: lake.bronze.read(),
    "readings": lambda lake: clean_observations(lake.bronze.read(), lake.feed),
    "silver_stored": lambda lake: lake.silver.read(),
    "gold_stored": lambda lake: lake.gold.read(),
    "serving_stored": lambda lake: lake.serving.read(),
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a dataset table with its declared schema. Raises if the table is missing."""
    snapshot_path = f"{data_dir}/{table_name}.parquet"
    if table_name in _LAYERS and not files.exists(spark, snapshot_path):
        if lake := Lake.open(spark, data_dir):
            return _LAYERS[table_name](lake).select(*TABLES[table_name])
    return spark.read.schema(schemas.to_ddl(TABLES[table_name])).parquet(snapshot_path)


def run_with_conflict_retry(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a query. On a lake, materialize the result and retry if a concurrent merge conflicts."""
    if not (lake := Lake.open(spark, data_dir)):
        return query(spark, data_dir)

    def run_query(_df: DataFrame) -> DataFrame:
        return materialize(query(spark, data_dir), "result")

    return lake.silver.read_beside_writer(
        lambda _df: lake.gold.read_beside_writer(run_query)
    )
