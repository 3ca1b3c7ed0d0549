"""Strict JSON parsing: complete documents only, with no coercion between strings and numbers."""

import json
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    btrim,
    coalesce,
    col,
    expr,
    json_object_keys,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    try_element_at,
    when,
)

from buswake.functions.planning import with_pushdown_barrier, let

# The only closing brace is the last character, so an object that parses has no trailing content.
_FLAT_OBJECT = r"\A\{[^}]*+\}\z"

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Spark's parser accepts other spellings of infinity besides Infinity and -Infinity.
_NONSTANDARD_TOKEN = rf'(?s)\A(?:[^"I+]++|"{_STRING_CONTENT}"|Infinity|\+(?!I))*+[I+]'

# Grammar for fast-path array elements: at most one nested level, and no escapes in keys.
_WHITESPACE = r"[ \t\r\n]*+"
_UNESCAPED_CHARS = r'[^"\\\x00-\x1F]*+'
_SCALAR = (
    rf"(?:-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|null|true|false|NaN|-?+Infinity"
    rf'|"{_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS})*+")'
)


def _build_value_pattern(inner: str) -> str:
    """Build a regex that matches a scalar, or an object or array of ``inner`` values."""
    members = rf'(?:"{_UNESCAPED_CHARS}"{_WHITESPACE}:{_WHITESPACE}{inner}{_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}})))*+'
    items = rf"(?:{inner}{_WHITESPACE}(?:,{_WHITESPACE}(?!\])|(?=\])))*+"
    return rf"(?>{_SCALAR}|\{{{_WHITESPACE}{members}\}}|\[{_WHITESPACE}{items}\])"


_FLAT_VALUE = _build_value_pattern(_SCALAR)
_NEXT_KEY = rf'\G[{{,]{_WHITESPACE}"({_UNESCAPED_CHARS})"{_WHITESPACE}:{_WHITESPACE}{_FLAT_VALUE}{_WHITESPACE}'

# Each match is anchored to the end of the previous one. Only the end of the array yields an empty capture.
_NEXT_ELEMENT = (
    rf"\G(?:(?:\A{_WHITESPACE}\[|(?!\A),){_WHITESPACE}({_build_value_pattern(_FLAT_VALUE)}){_WHITESPACE}"
    rf"|(?:\A{_WHITESPACE}\[{_WHITESPACE}|(?!\A))\]{_WHITESPACE}\z)"
)

_ELEMENTS_TYPE = pa.list_(
    pa.struct([("text", pa.string()), ("field_count", pa.int32())])
)
_ARRAY_DELIMITER = re.compile(rf"{_WHITESPACE}[\[,\]]{_WHITESPACE}")


def parse_object(text: str, schema: Mapping[str, str]) -> Column:
    """Parse selected top-level keys of a JSON column into a struct of ``bigint``, ``double`` or ``string`` fields.

    The struct is null unless the text is exactly one complete object. Missing keys, values of the wrong
    JSON type and NaN become null. Only a ``double`` can be ``Infinity`` or ``-Infinity``. A ``bigint`` may be
    written as 7, 7.0 or 7e0.

    Nearly all objects are flat and have the expected types. For those a plain ``from_json`` is exact, and
    several times as fast as the strict fallback used for the rest.
    """
    ddl = ", ".join(
        f"{key} {'variant' if dtype == 'string' else dtype}"
        for key, dtype in schema.items()
    )
    options = "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'unread')"
    # Plain from_json also accepts a quoted "Infinity" as a double, so infinite values need the strict parser.
    finite_checks = [
        f"NOT abs(plain.{key}) <=> double('inf')"
        for key, dtype in schema.items()
        if dtype == "double"
    ]
    use_fast_path = " AND ".join(
        ["plain.unread IS NULL", *finite_checks, f"{text} RLIKE r'{_FLAT_OBJECT}'"]
    )
    has_nonstandard_token = f"(contains({text}, 'INF') OR contains({text}, '+Inf')) AND {text} RLIKE r'{_NONSTANDARD_TOKEN}'"

    def build_field_sql(key: str, dtype: str) -> str:
        field = f"plain.{key}"
        return {
            "string": _cast_variant(field, dtype),
            "double": f"nanvl({field}, NULL)",
            "bigint": field,
        }[dtype]

    fields = ", ".join(
        f"{build_field_sql(key, dtype)} AS {key}" for key, dtype in schema.items()
    )
    parse_sql = f"IF({has_nonstandard_token}, NULL, IF({use_fast_path}, struct({fields}), {_parse_object_strict(text, schema)}))"
    return expr(
        let("plain", f"from_json({text}, '{ddl}, unread string', {options})", parse_sql)
    )


def _parse_object_strict(text: str, schema: Mapping[str, str]) -> str:
    """Build the SQL for the `parse_object` fallback, which handles arbitrary input.

    ``from_json`` stops at the end of the first value and ignores trailing content, so the text is parsed as
    the first of two array elements. The second is a sentinel holding the text's hash, which the text cannot forge.
    ``from_json`` also tolerates malformed syntax inside a field that it converts, so a second parse converts none.
    """
    checksum = f"CAST(xxhash64({text}) AS string)"

    def build_parse_sql(keys: list[str]) -> str:
        variant_fields = ", ".join(f"{key}: variant" for key in keys)
        wrapped_json = f"""concat('[', {text}, ',{{"seal":', {checksum}, '}}]')"""
        return f"from_json({wrapped_json}, 'array<struct<{variant_fields}>>', map('allowSingleQuotes', 'false'))"

    is_valid = f"size({build_parse_sql([])}) = 2 AND get(pair, 0) IS NOT NULL AND CAST(get(pair, 1).seal AS string) = {checksum}"
    fields = ", ".join(
        f"{_cast_variant(f'pair[0].{key}', dtype)} AS {key}"
        for key, dtype in schema.items()
    )
    return let(
        "pair",
        build_parse_sql([*schema, "seal"]),
        f"IF({is_valid}, struct({fields}), NULL)",
    )


def _cast_variant(variant: str, dtype: str) -> str:
    """Build SQL that casts a variant to ``dtype``, or yields null if its JSON type does not match.

    ``to_json`` keeps the quotes around strings, so they never cast to numbers.
    """
    text = f"to_json({variant})"
    as_double = f"try_cast({text} AS double)"
    as_decimal = f"try_cast({text} AS decimal(38, 19))"
    as_bigint = f"IF({as_decimal} % 1 = 0 AND {as_double} % 1 = 0, try_cast({as_decimal} AS bigint), NULL)"
    return {
        "string": f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS string), NULL)",
        "double": f"IF(schema_of_variant({variant}) = 'DOUBLE', nanvl(CAST({variant} AS double), NULL), {as_double})",
        "bigint": f"coalesce(try_cast({text} AS bigint), {as_bigint})",
    }[dtype]


def field_types(text: str) -> Column:
    """Return each top-level ``field`` of a valid object with its ``json_type``. Duplicate keys use the last value.

    Parsing as a map turns every value into a string, so JSON strings are first prefixed with a letter that
    no other value starts with.
    """
    prefixed_json = f"""regexp_replace({text}, r'(?s)"({_STRING_CONTENT})"', '"s$1"')"""
    json_type = """CASE coalesce(left(entry.value, 1), 'n') WHEN 'n' THEN 'null' WHEN 's' THEN 'string'
                   WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
                   ELSE 'number' END"""
    entry_lambda = f"(entry, place) -> struct(substr(entry.key, 2) AS field, place, {json_type} AS json_type)"
    sorted_entries = f"sort_array(transform(map_entries(from_json({prefixed_json}, 'map<string, string>')), {entry_lambda}))"
    deduplicated = let(
        "entries",
        sorted_entries,
        "filter(entries, (one, n) -> NOT one.field <=> get(entries, n + 1).field)",
    )
    return expr(
        f"transform({deduplicated}, one -> struct(one.field AS field, one.json_type AS json_type))"
    )


def with_array_elements(df: DataFrame, text: Column) -> DataFrame:
    """Split a JSON array into an ``elements`` column, for use with `to_single_line` and `field_count`.

    The column is null unless the text is exactly one complete array. Elements keep their raw text, so numbers
    are never rounded or reformatted. A regex validates and splits typical arrays in the JVM. Only bracketed
    text that it cannot fully match falls back to Python's parser.
    """
    is_full_match = try_element_at("matches", lit(-1)).eqNullSafe("")
    fallback_text = when(~is_full_match & btrim(text, lit(" \t\r\n")).like("[%]"), text)
    regex_elements = expr(
        "transform(array_remove(matches, ''), text -> struct(text, int(NULL) AS field_count))"
    )
    # Marked non-deterministic only to stop Spark from re-evaluating the UDF for a downstream filter.
    parse_udf = arrow_udf(
        _parse_arrays, "array<struct<text: string, field_count: int>>"
    ).asNondeterministic()
    return (
        df.withColumn(
            "matches",
            with_pushdown_barrier(regexp_extract_all(text, lit(_NEXT_ELEMENT), 1)),
        )
        .withColumn("parsed", parse_udf(fallback_text))
        .select(
            *df.columns,
            when(is_full_match, regex_elements)
            .otherwise(col("parsed"))
            .alias("elements"),
        )
    )


def to_single_line(element: Column) -> Column:
    """Remove line breaks from an element's text. This is safe because JSON only allows them between tokens."""
    text = element["text"]
    single_line = regexp_replace(text, rf"[\r\n]{_WHITESPACE}", "")
    return when(text.contains("\n") | text.contains("\r"), single_line).otherwise(text)


def field_count(element: Column) -> Column:
    """Count an element's distinct keys; null if it is not an object.

    Falls back to a regex because ``json_object_keys`` returns null for objects containing NaN.
    """
    text = element["text"]
    keys = coalesce(json_object_keys(text), regexp_extract_all(text, lit(_NEXT_KEY), 1))
    return coalesce(
        element["field_count"], when(text.startswith("{"), size(array_distinct(keys)))
    )


def _parse_arrays(documents: pa.Array) -> pa.Array:
    return pa.array(
        [document and _split_array(document) for document in documents.to_pylist()],
        _ELEMENTS_TYPE,
    )


def _split_array(document: str) -> list[tuple[str, int | None]] | None:
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    try:
        items = decoder.decode(document)
    except (ValueError, RecursionError):
        return None
    elements, end = [], 0
    for item in items:
        start = _ARRAY_DELIMITER.match(document, end).end()
        end = decoder.raw_decode(document, start)[1]
        elements.append(
            (document[start:end], len(item) if isinstance(item, dict) else None)
        )
    return elements
