"""Distinct Kafka message counts that avoid shuffling one row per message.

Offsets are consecutive within a partition, so each task holds contiguous ranges. Encoding them as
a bitmap shuffles up to 64 offsets in a single row, and duplicates map to the same bit.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from obsflow.functions.columns import floor_div

BLOCK = ("kafka_partition", "offset_block")
OFFSETS_PER_BLOCK = 64


def offset_block() -> Column:
    """Return the index of the offset block that contains the message."""
    return floor_div("kafka_offset", OFFSETS_PER_BLOCK)


def count_messages() -> Column:
    """Count distinct offsets exactly. Each group must lie within a single ``BLOCK``."""
    return expr(
        f"bit_count(bit_or(shiftleft(1L, int(pmod(kafka_offset, {OFFSETS_PER_BLOCK})))))"
    )
