"""Serialize typed values to strings and parse strings produced by a legacy writer."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    decode,
    length,
    lit,
    lpad,
    regexp_extract_all,
    substring,
    to_json,
    transform,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wirelake.functions.times import format_utc

# The pandas string representations of missing objects, numbers and timestamps.
NULL_STRINGS = ("None", "nan", "NaT")

_NUMBER_PATTERN = r"\A\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|inf)\s*\z"
_ITEM_PATTERN = r"""(?:None|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_PATTERN = (
    rf"(?s)\A\s*\[\s*(?:{_ITEM_PATTERN}\s*(?:,\s*{_ITEM_PATTERN}\s*)*+,?\s*)?\]\s*\z"
)
_ESCAPE_OR_LITERAL_PATTERN = (
    r"(?s)\\x\p{XDigit}{2}|\\u\p{XDigit}{4}|\\U\p{XDigit}{8}|\\.|[^\\]+"
)
# Match only valid Unicode escapes. Surrogates and out-of-range code points are left escaped.
_CODE_POINT_PATTERN = (
    r"(?i)\A\\(?!u0*d[89a-f]..\z)[xu](?:0*|0010(?=.{4}\z))\p{XDigit}{2,5}\z"
)
_SHORT_ESCAPES = {
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\'": "'",
    r"\"": '"',
    "\\\\": "\\",
}


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, escaping special characters."""
    return col(quoted(name))


def to_json_string(column: Column | str) -> Column:
    """Serialize an array, map or struct to compact JSON. Omit null fields; keep null elements."""
    return to_json(column, {"ignoreNullFields": "true", "timeZone": "UTC"})


def cast_to_string(column: Column, data_type: DataType) -> Column:
    """Convert a column of any type to a string, preserving nulls."""
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return format_utc(column)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return to_json_string(column)
    if isinstance(data_type, BinaryType):
        return F.hex(column)
    return column.cast("string")


def is_blank(text: Column | str) -> Column:
    """Return whether a string is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def replace_null_strings(text: Column) -> Column:
    """Replace values that exactly match one of `NULL_STRINGS` with null."""
    return when(~text.isin(*NULL_STRINGS), text)


def parse_number(text: Column) -> Column:
    """Parse decimal text as a double, or null if invalid. A plain cast accepts `1d` and `0x1p3`."""
    return when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")


def parse_printed_list(text: Column) -> Column:
    """Parse a Python list literal of strings, such as `['world', None]`; null if invalid."""
    items = regexp_extract_all(text, lit(f"(?s){_ITEM_PATTERN}"), 0)
    return when(
        text.rlike(_LIST_PATTERN),
        transform(items, lambda item: when(item != "None", _unquote(item))),
    )


def _unquote(item: Column) -> Column:
    unquoted = item.substr(lit(2), length(item) - 2)
    tokens = regexp_extract_all(unquoted, lit(_ESCAPE_OR_LITERAL_PATTERN), 0)
    return array_join(transform(tokens, _unescape), "")


def _unescape(piece: Column) -> Column:
    code_point = unhex(lpad(substring(piece, 3, 8), 8, "0"))
    character = when(piece.rlike(_CODE_POINT_PATTERN), decode(code_point, "UTF-32"))
    for escape, replacement in _SHORT_ESCAPES.items():
        character = character.when(piece == escape, replacement)
    return character.otherwise(piece)
