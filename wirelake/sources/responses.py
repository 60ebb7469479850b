"""Validate landed responses and unnest the records of valid ones.

A response is valid if its HTTP status is below 400 and its body is a single JSON object whose
`data` is an array of objects. Its `outcome` is the first of these that applies:

* `request_failed`: the status is missing, or is 400 or above
* `bad_json`: the body is not exactly one JSON value
* `no_data`: the body is not an object with a `data` key
* `bad_data`: `data` is not an array of objects
* `empty` or `ok`: a valid response without or with records, respectively
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_filter,
    map_keys,
    map_values,
    posexplode_outer,
    regexp_replace,
    reverse,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from wirelake.functions.times import parse_iso_time
from wirelake.schemas import EXTRA_KEYS, TEXT, TEXT_LIST, TIME, columns

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_MINIMAL_RECORD_SCHEMA = columns(uuid=TEXT)
# Matches a JSON string and, if it is a key with a string value, the colon and that value. The
# closing quote is optional to avoid rescanning a truncated string from each quote inside it.
_REST_OF_STRING = r'(?s:[^"\\]++|\\.)*+"?+'
_STRING_AND_TEXT_VALUE = (
    rf'("{_REST_OF_STRING})(?:[ \t\r\n]*(:)[ \t\r\n]*(")({_REST_OF_STRING}))?'
)


def classify_responses(
    responses: DataFrame, record_type: DataType = _MINIMAL_RECORD_SCHEMA
) -> DataFrame:
    """Add each response's `outcome` and `records` (an array of `record_type`, null if invalid).

    Valid bodies are parsed once. Only invalid bodies are parsed again, to classify the error.
    """
    request_succeeded = coalesce(col("http_status") < 400, lit(False))
    parsed_body = _parse_with_sentinel(columns(data=ArrayType(record_type), seal=TEXT))
    with_sentinel = responses.withColumn("_seal", xxhash64("body").cast(TEXT))
    # Wrap the parse in explode() so the optimiser cannot inline it into every use of its result.
    parsed = with_sentinel.withColumn(
        "_parsed", explode(array(when(request_succeeded, parsed_body)))
    )

    values = col("_parsed.values")
    data = get(values, 0)["data"]
    is_valid = (
        isnull("_parsed.unreadable")
        & (get(values, 1)["seal"] == col("_seal"))
        & forall(data, lambda record: record.isNotNull())
    )
    outcome = (
        when(~request_succeeded, "request_failed")
        .when(is_valid, when(size(data) > 0, "ok").otherwise("empty"))
        .when(~_is_single_json_value(), "bad_json")
        .when(array_contains(json_object_keys("body"), "data"), "bad_data")
        .otherwise("no_data")
    )
    output_cols = {"outcome": outcome, "records": when(is_valid, data)}
    return parsed.withColumns(output_cols).drop("_seal", "_parsed")


def record_count() -> Column:
    """Return the number of records per response. Use after `classify_responses`."""
    return coalesce(array_size("records"), lit(0)).alias("record_count")


def parse_responses(
    responses: DataFrame, record_schema: StructType, *, all_bodies: bool = False
) -> DataFrame:
    """Parse responses into one row per `record`, with `position`, `outcome` and `record_count`.

    A response without records produces one row. Only invalid responses keep their body, unless
    `all_bodies` is true. The functions below accept a materialized copy of this output in place of
    raw responses, so a job parses each body only once.

    Missing keys become null, and duplicate keys keep the last value. Undeclared keys go to
    `EXTRA_KEYS` as strings, or are ignored if `record_schema` lacks that field. A type mismatch
    never drops a record: every value is read as a string and then cast, becoming null on failure.
    A single value in a string array field is wrapped in a one-element array.
    """
    if _is_parsed(responses):
        return responses
    array_field_names = [
        field.name for field in record_schema if field.dataType == TEXT_LIST
    ]
    typed_cols = [
        _typed_value(field, record_schema.names).alias(field.name)
        for field in record_schema
    ]
    return (
        classify_responses(responses, MapType(TEXT, TEXT))
        .withColumns(
            {
                "_marked": _parse_marked_fields(array_field_names),
                "body": when(isnull("records") | all_bodies, col("body")),
                "record_count": record_count(),
            }
        )
        .select("*", posexplode_outer("records").alias("position", "_sent"))
        .withColumn("_keys", reverse(map_keys("_sent")))
        .withColumn("record", struct(*typed_cols))
        .drop("records", "_marked", "_sent", "_keys")
    )


def get_response_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per response with `outcome` and `record_count`. Keep only invalid bodies."""
    if _is_parsed(responses):
        return responses.filter(zeroifnull("position") == 0).drop("position", "record")
    if "outcome" in responses.columns:
        return responses
    output_cols = {
        "body": when(isnull("records"), col("body")),
        "record_count": record_count(),
    }
    return classify_responses(responses).withColumns(output_cols).drop("records")


def is_valid_response() -> Column:
    """Return whether `outcome` indicates a valid response."""
    return col("outcome").isin("ok", "empty")


def get_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return failed or malformed responses with their original columns and `outcome`."""
    return (
        get_response_outcomes(responses)
        .filter(~is_valid_response())
        .drop("record_count")
    )


def unnest_records(
    responses: DataFrame, record_schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Flatten valid responses to one row per record, with `passthrough_cols` and `position`."""
    parsed = parse_responses(
        responses, record_schema, all_bodies="body" in passthrough_cols
    )
    return parsed.filter(isnotnull("position")).select(
        "record.*", *passthrough_cols, "position"
    )


def body_with_string_markers() -> Column:
    """Return the body with every key's string value prefixed with a colon.

    The JSON values `"7"` and `7` are indistinguishable when read as strings. With the marker, a
    value's first character identifies its type. Spark's variant type also preserves types, but it
    rejects duplicate keys and corrupts strings unless the JVM's default charset is UTF-8.
    """
    return regexp_replace("body", _STRING_AND_TEXT_VALUE, "$1$2$3$2$4")


def read_response_files(
    spark: SparkSession, path: str, extracted_at: datetime, locale: str, language: str
) -> DataFrame:
    """Read saved response bodies, one per file, as the landed responses of a single extraction."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("response_id"),
        lit(extracted_at).alias("extracted_at"),
        lit(locale).alias("query_locale"),
        lit(language).alias("query_language"),
        lit(None).cast("int").alias("query_limit"),
        lit(1).alias("page"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def _is_parsed(responses: DataFrame) -> bool:
    return "record" in responses.columns


def _parse_with_sentinel(value_type: DataType) -> Column:
    """Parse the body as the first of two `values`, followed by its hash (`_seal`) as a sentinel.

    Spark stops parsing after one JSON value and ignores trailing content. The sentinel is the
    second element only if the body contains exactly one value.
    """
    wrapped_json = concat(
        lit('{"values":['), "body", lit(',{"seal":"'), "_seal", lit('"}]}')
    )
    return from_json(
        wrapped_json,
        columns(values=ArrayType(value_type), unreadable=TEXT),
        _STRICT_JSON,
    )


def _is_single_json_value() -> Column:
    parsed = _parse_with_sentinel(TEXT)
    sentinel_matches = parsed["unreadable"].isNull() & get(
        parsed["values"], 1
    ).contains(col("_seal"))
    return coalesce(sentinel_matches, lit(False))


def _parse_marked_fields(field_names: list[str]) -> Column:
    """Parse the given record fields with string markers, to tell arrays from array-like strings.

    Only bodies that may contain a string starting with `[` are parsed.
    """
    envelope_schema = columns(
        data=ArrayType(columns(**dict.fromkeys(field_names, TEXT)))
    )
    is_ambiguous = col("body").contains('"[') | col("body").contains(r"\u005")
    return when(
        is_ambiguous, from_json(body_with_string_markers(), envelope_schema)["data"]
    )


def _typed_value(field: StructField, field_names: list[str]) -> Column:
    if field.name == EXTRA_KEYS:
        declared_keys = [name for name in field_names if name != EXTRA_KEYS]
        has_extra_keys = exists("_keys", lambda key: ~key.isin(declared_keys))
        return when(
            has_extra_keys,
            to_json(map_filter("_sent", lambda key, _: ~key.isin(declared_keys))),
        )
    # `_keys` is reversed to find the last occurrence. A missing key has position 0, which gives an
    # out-of-bounds index and therefore null.
    index = size("_keys") - array_position("_keys", field.name).cast("int")
    text = get(map_values("_sent"), index)
    if field.dataType == TEXT_LIST:
        is_array = coalesce(get("_marked", "position")[field.name], text).startswith(
            "["
        )
        return when(is_array, from_json(text, TEXT_LIST)).when(
            text.isNotNull(), array(text)
        )
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return from_json(text, field.dataType)
    if field.dataType == TIME:
        return parse_iso_time(text)
    return text if field.dataType == TEXT else text.try_cast(field.dataType)
