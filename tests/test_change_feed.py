"""Test the change data feed that records each batch's changes to the silver table."""

from unittest.mock import MagicMock

import pytest

from obsflow.plans.silver import upsert_with_changes
from tests.building import NAN, reading, readings
from tests.comparing import assert_same_rows

OLD = reading(1, temperature_2m=NAN, weather_code=None)
KEPT = reading(9, latitude=1.0)
CORRECTED = reading(3)
ADDED = reading(5, latitude=2.0)
BATCH = reading(2), CORRECTED, CORRECTED, reading(4, latitude=1.0), ADDED

EXPECTED_CHANGES = [
    {"batch_number": 7, "change_type": "update_before", **OLD},
    {"batch_number": 7, "change_type": "update_after", **CORRECTED},
    {"batch_number": 7, "change_type": "insert", **ADDED},
]


@pytest.fixture
def merge(spark, lake):
    lake.silver.write(readings(spark, OLD, KEPT))
    updates_df = readings(spark, *BATCH)
    return lambda batch_id: upsert_with_changes(
        updates_df, lake.silver, lake.silver_changes, batch_id
    )


def test_records_only_changed_rows(lake, merge):
    merge("batch-7")
    merge("batch-8")
    assert_same_rows(lake.silver_changes.read(), EXPECTED_CHANGES)


@pytest.mark.parametrize(
    "step",
    ["logs.AppendLog.append", "tables.KeyedTable._store_changes", "files.write_note"],
    ids=["before the feed", "before silver", "after both"],
)
def test_batch_retry_after_crash_is_idempotent(lake, merge, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(
            f"obsflow.sources.{step}", MagicMock(side_effect=OSError("crash"))
        )
        merge("batch-7")
    merge("batch-7")
    assert_same_rows(lake.silver_changes.read(), EXPECTED_CHANGES)
    assert_same_rows(lake.silver.read(), [CORRECTED, KEPT, ADDED])
