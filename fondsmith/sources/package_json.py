"""Parse and validate packages that arrive as JSON strings."""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from fondsmith.functions.values import is_blank, quoted
from fondsmith.operators.execution import ship_library
from fondsmith.operators.frames import extend
from fondsmith.sources.schemas import TABLES, parsed

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_CORRUPT_RECORD_COLUMN = "_fondsmith_misfit"
_SENTINEL_FIELD = "_fondsmith_seal"

# Matches strings in a re-serialized package that may be coerced numbers, arrays or objects.
_MAYBE_COERCED_PATTERN = (
    r"""[:,\[]"(?:[{\[]|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"|\\"-?Infinity)"""
)
_SEPARATORS = re.compile(r"[ \t\r\n,:]*")
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str)


def parse_packages(messages_df: DataFrame) -> DataFrame:
    """Parse each row's `body` with the package schema. Malformed input never fails the job.

    Adds `status` and, when it is `ok`, the typed `package`. Otherwise the status is `corrupt`
    (not exactly one JSON object), `misshapen` (type mismatch in a struct or array field) or
    `unidentified` (no identifier). Non-string values in string fields keep their raw JSON text.
    """
    schema = quoted(f"{TABLES['packages']}, {_CORRUPT_RECORD_COLUMN} string")
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"
    # Spark never inlines a generator, so `explode` ensures that the body is parsed once with the
    # full schema, regardless of which fields are selected downstream.
    package_expr = f"from_json(body, {schema}, {options})"
    validated_df = extend(
        extend(messages_df, package=f"explode(array({package_expr}))"),
        status=f"""
            CASE WHEN NOT {_is_single_json_object("body")} THEN 'corrupt'
                 WHEN package.{_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'misshapen'
                 WHEN {is_blank("package.identifier")} THEN 'unidentified'
                 ELSE 'ok' END""",
    )
    # Spark's parser reformats values when coercing them to strings: 1.10 becomes 1.1. Reparse
    # the few bodies that may be affected, converting those values to JSON strings first.
    needs_reparse = (
        f"status = 'ok' AND to_json(package) RLIKE {quoted(_MAYBE_COERCED_PATTERN)}"
    )
    reparsed_df = extend(
        _with_normalized_body(validated_df, f"if({needs_reparse}, body, NULL)"),
        package=f"coalesce(from_json(_plain_body, {schema}, {options}), package)",
    ).drop("_plain_body")
    typed_df = reparsed_df.withColumn(
        "package", reparsed_df["package"].dropFields(_CORRUPT_RECORD_COLUMN)
    )
    return extend(typed_df, package="if(status = 'ok', package, NULL)")


def _with_normalized_body(df: DataFrame, body_expr: str) -> DataFrame:
    """Add `_plain_body`: the JSON body with non-string values in its string fields quoted.

    The body must match the structure of the package schema.
    """
    ship_library(df.sparkSession)
    schema = parsed(TABLES["packages"])

    @F.arrow_udf("string")
    def normalize_bodies(bodies: pa.Array) -> pa.Array:
        normalized = [
            text and json.dumps(_read(text, 0, schema)[0])
            for text in bodies.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return df.withColumn("_plain_body", normalize_bodies(F.expr(body_expr)))


def _read(text: str, pos: int, data_type: DataType) -> tuple[object, int]:
    """Parse the next value from `pos` and return it with its end offset.

    The value must be valid JSON and match the structure of `data_type`.
    """
    pos = _SEPARATORS.match(text, pos).end()
    if isinstance(data_type, StringType) or text.startswith("null", pos):
        value, end = _DECODER.raw_decode(text, pos)
        return (value if isinstance(value, str | None) else text[pos:end]), end
    is_array = isinstance(data_type, ArrayType)
    children, pos = {}, pos + 1
    while text[(pos := _SEPARATORS.match(text, pos).end())] not in "]}":
        if is_array:
            key = len(children)
            child_type = data_type.elementType
        else:
            key, pos = _DECODER.raw_decode(text, pos)
            child_type = (
                data_type[key].dataType if key in data_type.names else StringType()
            )
        children[key], pos = _read(text, pos, child_type)
    return (list(children.values()) if is_array else children), pos + 1


def _is_single_json_object(json_expr: str) -> str:
    """Build a SQL predicate that checks for exactly one JSON object with no trailing content.

    Spark's parser ignores everything after the first value. To detect trailing content, wrap the
    text in an array and append its MD5 hash as a sentinel, which the text itself cannot contain.
    The sentinel must then parse as the second of exactly two elements.
    """
    sentinel = f"md5({json_expr})"
    wrapped_json = (
        f"""concat('[', {json_expr}, ',{{"{_SENTINEL_FIELD}":"', {sentinel}, '"}}]')"""
    )
    elements = f"from_json({wrapped_json}, 'array<struct<{_SENTINEL_FIELD} string>>', map({_STRICT_JSON_OPTIONS}))"
    object_start_pattern = quoted(r"^[ \t\r\n]*\{")
    sentinel_matches = f"slice({elements}.{_SENTINEL_FIELD}, 2, 2) = array({sentinel})"
    return f"coalesce({json_expr} RLIKE {object_start_pattern} AND {sentinel_matches}, false)"
