"""Strict JSON parsing built on Spark's native parser.

By default, ``from_json`` ignores content after the first value and returns partial results on a
syntax error. Wrapping the text in a two-element array with an end marker detects both cases in a
single pass: the marker is parsed as the second element only if the text is one well-formed value.
Unquoted ``NaN``, which the VARIANT functions reject, is accepted as a number.

Spark also parses a quoted ``"NaN"`` as a number, and keeps an earlier value when the last value of
a duplicate key has the wrong type. The first case yields a non-finite number and the second sets
the corrupt record column. Only those records are reparsed, with the affected members rewritten.
"""

import re
import secrets
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from obsflow.functions.columns import ColumnOrName, is_finite, let
from obsflow.schemas import Schema, to_ddl

# The marker value is random, so input cannot forge a marker and close the array early.
_END_FIELD = "_end_of_text"
_END_VALUE = secrets.randbelow(10**18)
_END_MARKER = f'{{"{_END_FIELD}":{_END_VALUE}}}'
_VALUES_FIELD = f"values_{_END_VALUE}"
_CORRUPT_RECORD_COLUMN = "complaint"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Value prefixes that are known to be valid for each member type.
_VALID_START_PATTERNS = {
    "double": r"[-\dNI]",
    "integer": r"-?\d{1,9}+(?![\d.eE])",
    "struct": r"\{",
    "map": r"\{",
    "variant": '"',
}

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"
# In JSON only a closing quote can follow a word character, so this never matches in a string.
_NUMBER_AFTER_NAME = r'":(?<=\w":) ?-?(?:0|[1-9]\d*+)(?!\d)(?:(?<point>\.)\d++)?'


def _parse_before_marker(text: ColumnOrName, element_type: str) -> Column:
    wrapped = concat(lit("["), text, lit(f",{_END_MARKER}]"))
    return from_json(wrapped, f"array<{element_type}>", _JSON_OPTIONS)


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is one well-formed JSON value of any type. Never returns null."""
    is_valid = let(
        _parse_before_marker(text, "string"),
        lambda values: (size(values) == 2) & (get(values, 1) == _END_MARKER),
    )
    return coalesce(is_valid, lit(False))


@cache
def _member_types_by_path(members: str) -> dict[tuple[str, ...], str]:
    """Map each field path in a DDL schema to its type name, including nested fields."""

    def walk(struct: StructType, *parent_path: str) -> Iterator[tuple]:
        for field in struct:
            yield (*parent_path, field.name), field.dataType.typeName()
            if isinstance(field.dataType, StructType):
                yield from walk(field.dataType, *parent_path, field.name)

    return dict(walk(StructType.fromDDL(members)))


def _member_names_pattern(names: Sequence[str]) -> str:
    """Build a regex that matches any of the names, including Unicode-escaped spellings."""
    escaped = (
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in names
    )
    return rf"(?:{'|'.join(map(re.escape, names))}|(?=\w*+\\)(?:{'|'.join(escaped)}))"


def _suspect_member_pattern(members: str) -> str:
    """Build a regex that matches the name and colon before a possibly mistyped value.

    Group 1 captures the name, except for doubles, where a match is always a type mismatch.
    """
    names_by_type = {}
    for path, type_name in _member_types_by_path(members).items():
        names_by_type.setdefault(type_name, []).append(path[-1])
    patterns = {
        type_name: rf'{_member_names_pattern(names)}(?="\s*+:\s*+(?!null|{_VALID_START_PATTERNS.get(type_name, "null")}))'
        for type_name, names in names_by_type.items()
        if type_name != "string"
    }
    double_pattern = patterns.pop("double", "(?!)")
    return rf'"(?<=[{{,\s]")(?:{double_pattern}|({"|".join(patterns.values()) or "(?!)"}))"\s*+:'


def _schema_with_marker(members: Schema) -> str:
    return f"struct<{to_ddl({**members, _END_FIELD: 'bigint'})}>"


def parse_first_pass(text: ColumnOrName, members: Schema) -> Column:
    """Parse ``text`` into a struct of the parsed values and the corrupt record column.

    This is the expensive first step of :func:`parse_object`.
    """
    wrapped = concat(lit(f'{{"{_VALUES_FIELD}":['), text, lit(f",{_END_MARKER}]}}"))
    schema = f"{_VALUES_FIELD} array<{_schema_with_marker(members)}>, {_CORRUPT_RECORD_COLUMN} string"
    return from_json(wrapped, schema, _JSON_OPTIONS)


def reparse_if_needed(
    first_pass: Column, text: ColumnOrName, members: Schema
) -> Column:
    """Return the parsed value and end marker, reparsing corrupt or non-finite records.

    This second step is expensive only for the records that are reparsed.
    """
    needs_reparse = first_pass[_CORRUPT_RECORD_COLUMN].isNotNull()
    for path, type_name in _member_types_by_path(to_ddl(members)).items():
        if type_name == "double":
            needs_reparse |= ~is_finite(
                reduce(getitem, path, get(first_pass[_VALUES_FIELD], 0))
            )
    # Set each suspect member to null, then emit its value under the same key (empty for doubles).
    sanitized = regexp_replace(
        text, _suspect_member_pattern(to_ddl(members)), '$0null,"$1":'
    )
    second_pass = _parse_before_marker(sanitized, _schema_with_marker(members))
    return when(needs_reparse, second_pass).otherwise(first_pass[_VALUES_FIELD])


def checked_object(marked: Column) -> Column:
    """Return the parsed object if only the end marker follows it, otherwise null.

    This final step is cheap, so it can be evaluated repeatedly.
    """
    return when(
        (size(marked) == 2) & (get(marked, 1)[_END_FIELD] == _END_VALUE), get(marked, 0)
    )


def parse_object(text: ColumnOrName, members: Schema) -> Column:
    """Parse ``text`` into a struct, or null unless it is exactly one well-formed JSON object.

    Missing members, nulls and mistyped numbers become null without affecting other members.
    """
    marked = let(
        parse_first_pass(text, members),
        lambda parsed: reparse_if_needed(parsed, text, members),
    )
    return let(marked, checked_object)


def string_value(variant: Column) -> Column:
    """Extract the string from a VARIANT value, or null if it was not a JSON string."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def encode_json(members: Column, double_fields: Sequence[str]) -> Column:
    """Serialize a struct as UTF-8 JSON, including null fields.

    Spark quotes NaN and the infinities; these quotes are removed for ``double_fields``.
    """
    text = to_json(members, {"ignoreNullFields": "false"})
    non_finite_pattern = rf'([{{,]"(?:{"|".join(double_fields)})":)"(NaN|-?Infinity)"'
    return regexp_replace(text, non_finite_pattern, "$1$2").cast("binary")


def normalize_numbers(text: ColumnOrName) -> Column:
    """Replace numeric member values with ``10`` or ``1.0`` so that similar records compare equal.

    Names, types and well-formedness are preserved.
    """
    return regexp_replace(text, _NUMBER_AFTER_NAME, '":1${point}0')


def tag_strings(text: ColumnOrName) -> Column:
    """Prefix the content of every JSON string with a tag, including member names.

    Spark drops the quotes when it reads a member as a string, so ``"1"`` and ``1`` look alike.
    The tag lets :func:`tagged_members` and :func:`tagged_type` distinguish them.
    """
    return regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1"')


def tag_name(name: str) -> str:
    """Return a member name as it appears in tagged JSON."""
    return _STRING_TAG + name


def untag_name(name: ColumnOrName) -> Column:
    """Strip the tag prefix to recover the original member name."""
    return substr(name, lit(len(_STRING_TAG) + 1))


def tagged_members(text: ColumnOrName) -> Column:
    """Parse a tagged JSON object into an array of ``key`` and ``value`` string pairs.

    Duplicate keys keep their last value. Returns null unless the text is a well-formed object.
    """

    def deduplicate_keys(members: Column) -> Column:
        keys = map_keys(members)
        entries = map_entries(members)
        deduped = F.filter(
            entries,
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size(keys)), entry["key"]
            ),
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduped
        )

    return let(
        _parse_before_marker(text, "map<string,string>"),
        lambda values: when(
            (size(values) == 2) & (get(values, 1)[_END_FIELD] == str(_END_VALUE)),
            deduplicate_keys(values[0]),
        ),
    )


def tagged_type(value: Column) -> Column:
    """Infer the JSON type of a :func:`tagged_members` value, distinguishing integer from float."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("float")
    )
