"""Schema inference and key profiling for feed records."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count,
    desc,
    explode,
    from_json,
    inline,
    lit,
    lower,
    map_entries,
    map_keys,
    size,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    StructField,
    StructType,
)

from wirelake.lake.batches import BATCH_COLUMN, FIRST_BATCH_COLUMN
from wirelake.lake.layout import CATEGORY_LIST
from wirelake.operators.frames import select_columns
from wirelake.operators.profile import count_nulls_by_column
from wirelake.schemas import BIGINT, DELIVERED_STORY, EXTRA_KEYS, STORY, TEXT, columns
from wirelake.sources.responses import body_with_string_markers, classify_responses

# JSON type by a value's first character, once strings are marked. Anything else is a number.
_JSON_TYPES = {
    ":": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}
# Columns that the pipeline adds in the bronze and silver layers.
_RESERVED_NAMES = {
    *DELIVERED_STORY.names[len(STORY) :],
    BATCH_COLUMN,
    FIRST_BATCH_COLUMN,
    EXTRA_KEYS,
    CATEGORY_LIST,
    "published_ts",
    "published_date",
    "story_source_id",
    "is_short_title",
    "source_domain",
    "source_id",
    "source_name",
    "source_categories",
}


def explode_record_fields(responses: DataFrame) -> DataFrame:
    """Return one row per record key: `extracted_at`, `field_name`, `json_type` and `is_integer`.

    For duplicate keys in a record, the last value is kept, consistent with how records are loaded.
    """
    value = col("value")
    keys = map_keys("record")
    entries = map_entries("record")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    unique_entries = when(
        has_duplicates, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    json_type = when(value.isNull(), "null")
    for prefix, type_name in _JSON_TYPES.items():
        json_type = json_type.when(value.startswith(prefix), type_name)
    return (
        classify_responses(
            responses.withColumn("body", body_with_string_markers()),
            MapType(TEXT, TEXT),
        )
        .select("extracted_at", explode("records").alias("record"))
        .select("extracted_at", inline(unique_entries))
        .select(
            "extracted_at",
            col("key").alias("field_name"),
            json_type.otherwise("number").alias("json_type"),
            value.try_cast("bigint").isNotNull().alias("is_integer"),
        )
    )


def infer_record_schema(
    responses: DataFrame,
    declared_schema: StructType,
    existing_fields: Iterable[StructField] = (),
    max_columns: int = 500,
) -> StructType:
    """Extend `declared_schema` to preserve every key found in the responses.

    The `max_columns` most frequent undeclared keys become fields. The rest go to `EXTRA_KEYS`, as
    do keys with a case-insensitive name collision. Keys in `existing_fields` keep their stored type
    so that appends stay compatible. New keys with only boolean, integer or numeric values get that
    type. All others are stored as strings, with nested values as JSON.
    """
    used_names = {"", *_RESERVED_NAMES, *map(str.lower, declared_schema.names)}
    value_type = when(col("is_integer"), "integer").otherwise(col("json_type"))
    top_fields = (
        explode_record_fields(responses)
        .filter(~lower("field_name").isin(*used_names))
        .groupBy("field_name")
        .agg(collect_set(value_type), count("*").alias("records"))
        .orderBy(desc("records"), "field_name")
        .take(max_columns)
    )
    existing_types = {field.name.lower(): field.dataType for field in existing_fields}
    new_fields = {}
    for name, json_types, _ in sorted(top_fields):
        if name.lower() not in used_names:
            used_names.add(name.lower())
            new_fields[name] = existing_types.get(
                name.lower(), _infer_column_type(set(json_types) - {"null"})
            )
    if EXTRA_KEYS not in declared_schema.names:
        new_fields[EXTRA_KEYS] = TEXT
    return columns(declared_schema, **new_fields)


def profile_stored_keys(df: DataFrame, record_schema: StructType) -> DataFrame:
    """Return `filled_rows`, `null_rows` and `has_column` for each key in the loaded records."""
    declared_df = select_columns(
        df, [name for name in record_schema.names if name != EXTRA_KEYS]
    )
    extra_keys_map = from_json(EXTRA_KEYS, MapType(TEXT, TEXT))
    non_null_count = count(col("others")[col("column_name")])
    extra_key_stats = (
        df.select(extra_keys_map.alias("others"))
        .withColumn("column_name", explode(array_distinct(map_keys("others"))))
        .groupBy("column_name")
        .agg(non_null_count.alias("filled_rows"))
        .withColumn("null_rows", df.select(count("*")).scalar() - col("filled_rows"))
        .withColumn("has_column", lit(False))
    )
    return (
        count_nulls_by_column(declared_df)
        .withColumn("has_column", lit(True))
        .unionByName(extra_key_stats)
    )


def _infer_column_type(json_types: set[str]) -> DataType:
    if json_types == {"boolean"}:
        return BooleanType()
    if json_types == {"integer"}:
        return BIGINT
    return DoubleType() if json_types - {"integer"} == {"number"} else TEXT
