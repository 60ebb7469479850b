"""Convert bronze stories from the legacy writer, which stored every value as a string."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wirelake.functions.text import (
    quoted_col,
    parse_number,
    parse_printed_list,
    replace_null_strings,
)
from wirelake.functions.times import parse_iso_date, parse_iso_time, utc_date

# Maps legacy column names to current names.
RENAMED_COLUMNS = {
    "fecha_extraccion": "extracted_at",
    "endpoint_origen": "origin_endpoint",
    "pais_consulta": "query_locale",
    "idioma_consulta": "query_language",
    "fecha_publicacion": "published_ts",
    "fecha_particion": "stored_date",
}

_PARSERS = {
    "categories": parse_printed_list,
    "relevance_score": parse_number,
    "extracted_at": parse_iso_time,
    "published_ts": parse_iso_time,
    "stored_date": parse_iso_date,
}


def restore_types(legacy_df: DataFrame) -> DataFrame:
    """Rename legacy columns and restore their types and nulls. Unparseable values become null.

    The legacy table was partitioned by the date in each story's own UTC offset, kept here as
    `stored_date`. `published_date` is the UTC date, and `day_moved` flags rows where they differ.
    """
    renamed = legacy_df.withColumnsRenamed(RENAMED_COLUMNS)
    with_nulls = renamed.select(
        *[
            replace_null_strings(quoted_col(n).cast("string")).alias(n)
            for n in renamed.columns
        ]
    )
    typed = with_nulls.withColumns(
        {
            name: parse(col(name))
            for name, parse in _PARSERS.items()
            if name in renamed.columns
        }
    )
    dates_differ = coalesce(col("stored_date") != col("published_date"), lit(False))
    with_date = typed.withColumn("published_date", utc_date("published_ts"))
    return with_date.withColumn("day_moved", dates_differ)
