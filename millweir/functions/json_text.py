"""Strict (RFC 8259) JSON parsing and row serialization.

Field names are case-sensitive, and the last occurrence of a duplicate name is used. Extracting a field *as a string*
returns the decoded value for JSON strings and compact JSON otherwise, so ``77`` and ``"77"`` produce the same key.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from millweir.functions.arrays import bind, running_totals

_SENTINEL = "s" + secrets.token_hex(6)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
# Spark's JSON parser rejects very long field names, and the limit isn't configurable.
_LONG_NAME_CHARS = 10_000
_UP_TO_LONG_NAME_PATTERN = rf'\G((?:[^"]++|{_STRING_PATTERN}(?!\s*+:)|"{_CHAR_PATTERN}{{0,{_LONG_NAME_CHARS}}}+")*+)"{_CHAR_PATTERN}*+"'
_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z\z"
)


def parse_json_strict(text: Column | str, value_type: DataType) -> Column:
    """Parse ``text`` as ``value_type``, returning null unless it is exactly one JSON value of that type.

    Spark's parser ignores anything after the first value. To detect trailing content in the same
    pass, the input is wrapped as the first field of an object, followed by a sentinel field. The
    sentinel's name is random, so an input can't close the object early and forge it.
    """
    schema = StructType(
        [
            StructField(_SENTINEL, MapType(StringType(), value_type)),
            StructField("error", StringType()),
        ]
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"value":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )

    def unwrap(parsed: Column) -> Column:
        envelope = parsed[_SENTINEL]
        has_expected_keys = F.map_keys(envelope) == F.array(
            F.lit("value"), F.lit(_SENTINEL)
        )
        return F.when(parsed["error"].isNull() & has_expected_keys, envelope["value"])

    # Variants are built recursively, so keep the parser's 1,000-level nesting limit to avoid a stack overflow.
    depth_options = (
        {}
        if "variant" in value_type.simpleString()
        else {"maxNestingDepth": str(2**31 - 1)}
    )
    return bind(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS | depth_options), unwrap
    )


def extract_string_fields(text: Column | str, field_names: Sequence[str]) -> Column:
    """Extract the given fields into a struct of strings, returning null unless ``text`` is a single JSON object."""
    shortened = F.regexp_replace(text, _UP_TO_LONG_NAME_PATTERN, f'$1"{_SENTINEL}"')
    sanitized = F.coalesce(
        F.when(F.octet_length(text) > _LONG_NAME_CHARS, shortened), text
    )
    return parse_json_strict(
        sanitized, StructType([StructField(name, StringType()) for name in field_names])
    )


def _extract_raw_fields(text: Column | str) -> Column:
    """Return the ``name``, index (``place``) and raw ``text`` of each field in a valid JSON object of any size or depth."""

    def mark_field_boundaries(tokens: Column) -> Column:
        depth_deltas = F.transform(
            tokens,
            lambda t: F.when(t.isin("{", "["), 1)
            .when(t.isin("}", "]"), -1)
            .otherwise(0),
        )

        def mark_delimiter(token: Column, depth: Column) -> Column:
            return F.when(
                (depth == 0) | ((depth == 1) & token.isin("{", ",")), "\0"
            ).otherwise(token)

        return F.array_join(
            F.zip_with(tokens, bind(depth_deltas, running_totals), mark_delimiter), ""
        )

    def parse_field(raw_field: Column, index: Column) -> Column:
        name_array_json = F.concat(
            F.lit("["), F.regexp_extract(raw_field, _STRING_PATTERN, 0), F.lit("]")
        )
        name = F.get(
            F.from_json(name_array_json, "array<string>", _STRICT_JSON_OPTIONS), 0
        )
        return F.struct(
            name.alias("name"), index.alias("place"), raw_field.alias("text")
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf'{_STRING_PATTERN}|[{{}}\[\],]|[^"{{}}\[\],]++'), 0
    )
    return F.transform(
        F.filter(
            F.split(bind(tokens, mark_field_boundaries), r"\x00"),
            lambda part: part.contains(":"),
        ),
        parse_field,
    )


def get_field_names(text: Column | str) -> Column:
    """Return a valid JSON object's field names, including duplicates, to distinguish missing fields from null ones."""
    return F.coalesce(F.json_object_keys(text), _extract_raw_fields(text)["name"])


def set_json_field(text: Column | str, name: str, value_json: Column) -> Column:
    """Set ``name`` as the last field of a valid JSON object, preserving the other fields verbatim.

    Only the last occurrence of a duplicate name is kept. If there are no duplicates, splitting into fields is skipped.
    """

    def deduplicate_fields(sorted_fields: Column) -> Column:
        unique_fields = F.filter(
            sorted_fields,
            lambda f, i: (f["name"] != name)
            & ~f["name"].eqNullSafe(F.get(sorted_fields, i + 1)["name"]),
        )
        return F.array_join(
            F.sort_array(F.transform(unique_fields, lambda f: f.dropFields("name")))[
                "text"
            ],
            ",",
        )

    field_names = F.array_append(get_field_names(text), name)
    has_duplicates = bind(
        field_names, lambda names: F.size(F.array_distinct(names)) < F.size(names)
    )
    object_body = F.regexp_extract(text, r"(?s)\{\s*+(.*)\}", 1)
    other_fields = F.when(
        has_duplicates,
        bind(F.sort_array(_extract_raw_fields(text)), deduplicate_fields),
    ).otherwise(object_body)
    prefix = bind(
        other_fields,
        lambda body: F.when(body == "", "{").otherwise(
            F.concat(F.lit("{"), body, F.lit(","))
        ),
    )
    return F.concat(prefix, F.lit(f"{json.dumps(name)}:"), value_json, F.lit("}"))


def variant_to_map(value: Column) -> Column:
    """Convert a variant to ``map<string, variant>``, returning null unless it is an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    type_names = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    type_by_prefix = F.create_map(
        *(F.lit(item) for pair in type_names.items() for item in pair)
    )
    prefix = F.coalesce(F.substring(F.schema_of_variant(value), 1, 3), F.lit("VOI"))
    return F.coalesce(F.try_element_at(type_by_prefix, prefix), F.lit("number"))


def cast_if_json_type(
    value: Column, expected_json_type: str, spark_type: str
) -> Column:
    """Cast a variant to ``spark_type`` if it has the expected JSON type. Other types yield null and are never coerced."""
    return F.when(
        json_type(value) == expected_json_type,
        F.try_variant_get(value, "$", spark_type),
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return cast_if_json_type(value, "string", "string")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return cast_if_json_type(value, "number", "double")


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return cast_if_json_type(value, "boolean", "boolean")


def as_instant(value: Column) -> Column:
    """Parse a valid ``YYYY-MM-DDThh:mm:ssZ`` string as a timestamp, returning null for anything else."""
    return bind(
        as_string(value),
        lambda text: F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp")),
    )


def as_string_array(value: Column) -> Column:
    """Return a JSON array containing only strings as ``array<string>``, or null for anything else."""
    items = cast_if_json_type(value, "array", "array<variant>")
    all_strings = F.forall(items, lambda item: json_type(item) == "string")
    return F.when(all_strings, F.try_variant_get(value, "$", "array<string>"))


def row_json(columns: Sequence[Column | str]) -> Column:
    """Serialize the columns as a compact JSON object, including null fields at every nesting level."""
    return F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
