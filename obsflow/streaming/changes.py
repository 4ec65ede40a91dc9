"""Incremental processing of changed rows in a keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from obsflow.functions.columns import ColumnOrName
from obsflow.sources import files
from obsflow.sources.tables import KeyedTable
from obsflow.streaming.runner import AVAILABLE_NOW, run_stream


def process_changed_groups(
    table: KeyedTable,
    checkpoint: str,
    group_by: Sequence[ColumnOrName],
    handler: Callable[[DataFrame], object],
) -> None:
    """Call ``handler`` with the current rows of each group changed since its last successful run.

    ``group_by`` must consist of key columns, and groups must not span partitions. The checkpoint
    tracks the files already read and the last processed revision, so cost scales with the changes
    rather than the table's history. The table must not be written to concurrently.
    """

    def process_batch(changed_df: DataFrame, _batch_name: str) -> None:
        if not changed_df.isEmpty():
            handler(table.read_groups(changed_df, *group_by))

    if table.exists():
        revision_path = f"{checkpoint}/handled-revision"
        latest_revision = table.revision()
        changes = table.read_written(
            files.read_json_metadata(table.spark, revision_path, 0)
        ).select(*table.key)
        run_stream(changes, process_batch, checkpoint, AVAILABLE_NOW).wait()
        if table.revision() == latest_revision:
            files.write_note(table.spark, revision_path, latest_revision)
