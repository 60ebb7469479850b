"""Text tokenisation shared by all models."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, lower, regexp_extract_all


def distinct_words(text_col: str) -> Column:
    """Tokenise `text_col` into distinct lower-case runs of Unicode word characters."""
    return array_distinct(regexp_extract_all(lower(text_col), lit(r"(?U)\w+"), 0))
