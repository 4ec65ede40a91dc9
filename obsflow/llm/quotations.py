"""Reconstruct conversation threads from quoted replies and strip the quotes.

Email and forum replies quote their parent message with ``>`` prefixes. Quotes are noise in
training data, but they reveal the reply structure. Each quoted passage is hashed as a whole, by
sentence and by line, then joined to the first message that contains that text unquoted.

Parsing needs no shuffle. Linking and ordering shuffle only hashes and numbers, and each text is
shuffled once, with quotes removed, to join it to its position.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from obsflow.llm.batches import map_rows
from obsflow.llm.frames import materialize, text_bytes, workspace
from obsflow.llm.reply_trees import reading_order
from obsflow.operators.reuse import PersistFn
from obsflow.operators.series import with_row_number
from obsflow.operators.skew import salted_join

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+|\n[ \t\r]*\n")

# Quote attribution lines from English, German, French and Spanish email clients.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb\b[^:]{0,200}|a écrit|escribió)\s?:\s*$"
)

# Sentences and lines shorter than this are too common to identify their source.
_MIN_UNIT_CHARS = 12

_PARSED_SCHEMA = (
    "row_id long, conv_id long, turn long, role string, text_hash long, text string, "
    "said array<long>, quoted array<struct<level: int, unit: long, chars: long>>"
)
_THREAD_COLUMNS = ("position", "depth", "parent_turn", "linked_by_quote")


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    lines, in_code = [], False
    for line in text.split("\n"):
        prefix = "" if in_code else _QUOTE_PREFIX.match(line)[0]
        in_code ^= line.lstrip().startswith("```")
        lines.append((prefix.count(">"), line[len(prefix) :]))
    content_lines, next_level = [], 0
    for level, line in reversed(lines):
        if not (next_level > level and _ATTRIBUTION.search(line)):
            content_lines.append((level, line))
        next_level = level if line.strip() else next_level
    return content_lines[::-1]


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """Split a message into its unquoted text and a list of ``(nesting level, quoted passage)``.

    Quote attribution lines are dropped. Lines in a fenced code block are never treated as quotes.
    """
    if ">" not in text:
        return text, []
    blocks = groupby(_parse_quote_levels(text), itemgetter(0))
    passages = [
        (level, "\n".join(line for _, line in lines)) for level, lines in blocks
    ]
    if not any(level for level, _ in passages):
        return text, []
    unquoted = (
        passage.strip("\r\n")
        for level, passage in passages
        if not level and passage.strip()
    )
    quotes = [
        (level, passage) for level, passage in passages if level and passage.strip()
    ]
    return "\n".join(unquoted), quotes


def hash_passage_units(passage: str, salt: int) -> dict[int, int]:
    """Return ``{hash: length}`` for a passage's units: its full text, sentences and lines.

    Case and whitespace are normalized before hashing.
    """
    normalized = unicodedata.normalize("NFKC", passage).casefold()
    parts = {
        " ".join(part.split())
        for part in _SENTENCE_BREAK.split(normalized) + normalized.split("\n")
    }
    units = {part for part in parts if len(part) >= _MIN_UNIT_CHARS} | {
        " ".join(normalized.split())
    }
    return {
        xxh3_64_intdigest(unit.encode(), salt) - 2**63: len(unit)
        for unit in units
        if unit
    }


def _parse_partition(messages: Iterator[tuple]) -> Iterator[tuple]:
    for salt, *metadata, text in messages:
        unquoted, quotes = split_quotes(text.decode(errors="replace"))
        quoted_units = {
            (level, *unit)
            for level, passage in quotes
            for unit in hash_passage_units(passage, salt).items()
        }
        yield *metadata, unquoted, list(hash_passage_units(unquoted, salt)), list(
            quoted_units
        )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Assign each message a ``row_id``, strip its quotes and hash its text units.

    ``said`` holds the unquoted units and ``quoted`` holds the quoted ones. Hashes are salted by
    conversation, so a quote can only match within the same conversation.
    """
    conv_id, turn = (col(name).cast("long") for name in ("conv_id", "turn"))
    columns = {
        "salt": shiftrightunsigned(xxhash64(conv_id), 1),
        "row_id": monotonically_increasing_id(),
        "conv_id": conv_id,
        "turn": turn,
        "role": col("role").cast("string"),
        "text_hash": xxhash64(text_bytes()),
        "text": text_bytes(),
    }
    rows = messages.select(*(value.alias(name) for name, value in columns.items()))
    return materialize(
        map_rows(rows, _parse_partition, _PARSED_SCHEMA), "parsed-messages"
    )


def _number_messages(parsed: DataFrame, persist: PersistFn) -> DataFrame:
    """Deduplicate messages and number them consecutively from each conversation's ``root``."""
    grouped = parsed.groupBy("conv_id", "turn", "role", "text_hash")
    deduplicated = grouped.agg(F.min("row_id").alias("row_id"))
    sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "text_hash"]
    rows = with_row_number(deduplicated, "message", sort_keys, persist).withColumn(
        "conv", struct("conv_id")
    )
    conv_stats = rows.groupBy("conv").agg(
        F.min("message").alias("root"), count("*").alias("n_rows")
    )
    joined = salted_join(rows, persist(conv_stats), "conv", spread_by=["message"])
    return persist(
        joined.selectExpr("row_id", "message", "root", "n_rows AS n_messages", "turn")
    )


def _link_quotes(
    parsed: DataFrame, numbered: DataFrame, persist: PersistFn
) -> DataFrame:
    """Find the ``original`` that supplies the most quoted text per ``message`` and ``level``."""
    messages = parsed.join(numbered.select("row_id", "message"), "row_id")
    quoted_units = messages.select("message", inline("quoted"))
    quoted_hashes = parsed.select(explode("quoted.unit").alias("unit"))
    first_occurrences = (
        messages.select("message", explode("said").alias("unit"))
        .groupBy("unit")
        .agg(F.min("message").alias("original"))
        .join(quoted_hashes.groupBy("unit").agg(count("*").alias("n_rows")), "unit")
    )
    return (
        salted_join(quoted_units, persist(first_occurrences), "unit")
        .filter("original < message")
        .groupBy("message", "level", "original")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message", "level")
        .agg(F.max(struct("chars", "original"))["original"].alias("original"))
    )


def _infer_parents_from_quotes(links: DataFrame) -> DataFrame:
    """Infer parents from quote nesting: text at level ``n`` replies to text at level ``n + 1``.

    Nested quotes can therefore identify the parent of a message that quotes nothing itself. The
    outermost quote takes precedence.
    """
    outer_quotes = links.selectExpr(
        "message", "level + 1 AS level", "original AS reply"
    )
    return (
        links.join(outer_quotes, ["message", "level"], "left")
        .withColumn("reply", expr("if(level = 1, message, reply)"))
        .filter("original < reply")
        .groupBy(col("reply").alias("message"))
        .agg(F.max(struct(-col("level"), "original"))["original"].alias("quoted"))
    )


def thread_messages(messages: DataFrame, task_messages: int = 50_000) -> DataFrame:
    """Strip quotes from messages and compute their reply order within each conversation.

    A message's parent is the earlier message it quotes most, with ties going to the later one. If
    no quote identifies a parent, the previous message is used. The result has the input columns
    ``conv_id``, ``turn``, ``role`` and ``text``, plus ``position`` (zero-based; replies follow
    their parent), ``depth``, ``parent_turn`` and ``linked_by_quote``. ``task_messages`` limits how
    many messages of a conversation one task holds and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Unmatched quotes are also
    removed, and duplicate rows count once. Null turns sort last, and rows with the same turn are
    ordered by role and text hash. Rows with a null ``conv_id`` form one conversation, and other
    columns are ignored. Empty input returns an empty result.
    """
    parsed = _parse_messages(messages)
    with workspace(messages.sparkSession, "quotations") as persist:
        numbered = _number_messages(parsed, persist)
        parents = _infer_parents_from_quotes(
            persist(_link_quotes(parsed, numbered, persist))
        )
        previous = when(col("message") > col("root"), col("message") - 1)
        parent = coalesce("quoted", previous)
        links = persist(
            numbered.join(parents, "message", "left").withColumn("parent", parent)
        )
        replies = links.dropna(subset="parent").select("message", "parent")
        parent_turns = links.selectExpr(
            "message AS parent", "turn AS parent_turn"
        ).join(replies.groupBy("parent").agg(count("*").alias("n_rows")), "parent")
        threaded = (
            links.selectExpr(
                "message", "row_id", "quoted IS NOT NULL AS linked_by_quote"
            )
            .join(reading_order(links, task_messages, persist), "message")
            .join(
                salted_join(replies, persist(parent_turns), "parent"), "message", "left"
            )
        )
        positions = materialize(
            threaded.select("row_id", *_THREAD_COLUMNS), "thread-places"
        )
    return parsed.join(positions, "row_id").select(
        "conv_id", "turn", "role", "text", *_THREAD_COLUMNS
    )


def format_chats(threaded: DataFrame, part_messages: int = 1000) -> DataFrame:
    """Format threaded conversations as a ``messages`` array and a ``text`` with role markers.

    Long conversations are split into one row per ``part`` of at most ``part_messages`` messages.
    """
    entry = struct("position", coalesce("role", lit("unknown")).alias("role"), "text")
    parts = threaded.groupBy(
        "conv_id", expr(f"position div {part_messages}").alias("part")
    ).agg(sort_array(collect_list(entry)).alias("messages"))
    turns = transform(
        "messages", lambda m: concat(lit("<|"), m.role, lit("|>\n"), m.text)
    )
    return parts.withColumn("text", concat_ws("\n", turns))
