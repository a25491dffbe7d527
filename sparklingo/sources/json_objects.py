"""Extract top-level members from lines containing one strict JSON object of any size or depth.

Spark's parser handles nearly all lines, but is limited to 1,000 nesting levels, 1,000 digits per
number and 20 million characters per string. Long lines that it rejects fall back to a Python
parser without these limits.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklingo.session import prepare_workers
from sparklingo.sources.column_types import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    NESTED,
    NUMBER_PATTERN,
    STRING,
)

# Shorter lines cannot hit any of Spark's parser limits.
_LONG_LINE_THRESHOLD = 1000
_MEMBERS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["name", "kind", "text"], pa.string()))
)
_TOKEN_PATTERN = re.compile(
    r'[ \t\r\n]*+("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    rf"|{NUMBER_PATTERN}|true|false|null|[\[\]{{}}:,])"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def with_members(lines: DataFrame) -> DataFrame:
    """Parse `raw` into `members`, an array of (`name`, `kind`, `text`) structs in source order.

    For strings, `text` is the decoded value. For JSON nulls, both `kind` and `text` are null.
    `members` is null unless the line is exactly one JSON object.
    """
    prepare_workers(lines.sparkSession)

    @F.arrow_udf("array<struct<name:string,kind:string,text:string>>")
    def parse_members_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and parse_members(text) for text in texts.to_pylist()], _MEMBERS_TYPE
        )

    # The JSON parser ignores trailing content after the first value. To detect it, parse
    # [line, hash of line] as an array and check that the hash is the second element.
    raw = F.col("raw")
    sentinel = F.xxhash64("raw").cast("string")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), raw, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_strict = (
        F.try_variant_get("_json", "$[1]", "string") == sentinel
    ) & ~_has_invalid_unicode_escape(raw)
    values = F.when(
        is_strict, F.try_variant_get("_json", "$[0]", "map<string,variant>")
    )
    names = F.json_object_keys(raw)
    members = F.transform(
        names, lambda name: _member_struct(name, F.col("_values")[name])
    )
    fallback = parse_members_udf(
        F.when(F.isnull("_json") & (F.length(raw) > _LONG_LINE_THRESHOLD), raw)
    )
    return (
        lines.withColumn("_json", wrapped_json)
        .withColumns({"_values": values, "_second_try": fallback})
        .withColumn("members", F.nvl2("_values", members, "_second_try"))
        .drop("_json", "_values", "_second_try")
    )


def parse_members(line: str) -> list[tuple[str, str | None, str | None]] | None:
    """Parse one line like `with_members`, using an explicit stack to support any nesting depth."""
    members, stack, expected, pos = [], [], "{", 0
    while match := _TOKEN_PATTERN.match(line, pos):
        token, pos = match[1], match.end()
        # Punctuation is its own token type. Any other token is a name (n) or a value (v).
        token_type = (
            token
            if token in "[]{}:,"
            else "n" if token[0] == '"' and "n" in expected else "v"
        )
        if token_type not in expected:
            return None
        if len(stack) == 1 and token_type == "n":
            name = token
        if len(stack) == 1 and token_type in "v{[":
            start = match.start(1)
        if token_type in "{[":
            stack.append(token_type)
        elif token_type in "}]":
            stack.pop()
        if not stack:
            return None if line[pos:].strip(" \t\r\n") else members
        if len(stack) == 1 and token_type in "v}]":
            members.append((_decode_string(name), *_classify_value(line[start:pos])))
        after_comma = "n" if stack[-1] == "{" else "v{["
        transitions = {"{": "n}", "[": "v{[]", "n": ":", ":": "v{[", ",": after_comma}
        expected = transitions.get(token_type, "," + _CLOSING_BRACKETS[stack[-1]])
    return None


def _member_struct(name: Column, value: Column) -> Column:
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    kind = (
        F.when(variant_type.isin("STRING", "BIGINT", "BOOLEAN"), F.lower(variant_type))
        .when(variant_type.isin("OBJECT", "ARRAY"), NESTED)
        .when(variant_type != "VOID", DOUBLE)
    )
    return F.struct(
        name.alias("name"), kind.alias("kind"), value.cast("string").alias("text")
    )


def _has_invalid_unicode_escape(line: Column) -> Column:
    """Detect invalid Unicode escapes, as Spark accepts some non-ASCII letters as hex digits."""
    masked_line = F.replace(line, F.lit("\\\\"), F.lit("_"))
    return line.contains("\\u") & masked_line.rlike(r"\\u(?!\p{XDigit}{4})")


def _classify_value(value: str) -> tuple[str | None, str | None]:
    if value == "null":
        return None, None
    if value[0] == '"':
        return STRING, _decode_string(value)
    if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63:
        return BIGINT, value
    return (
        NESTED if value[0] in "{[" else BOOLEAN if value[0] in "tf" else DOUBLE
    ), value


def _decode_string(literal: str) -> str:
    """Decode a JSON string literal, replacing lone surrogates with "?" as Spark does."""
    return json.loads(literal).encode(errors="replace").decode()
