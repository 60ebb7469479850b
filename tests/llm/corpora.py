"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa", "ri", "po"),
    "bb": ("sch", "ung", "ei", "ber", "zü", "keit", "ach", "öl"),
    "cc": ("да", "но", "ли", "ст", "ве", "ру", "ко", "жи"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  leading and trailing  ",
    "no\u00a0break\u2003and\u3000other\x85spaces \x1c\x1f \u00a0 x",
    "nul\x00byte and emoji \U0001f600\U0001f600 e\u0301 İstanbul ﬁne",
    "日本語の文章には空白がありません。",
    "it's 12,345.67 they'll we'VE '' 's\n\n\n  x\r\n\r\n",
    "1234 5678 !!! ###",
    "line\nline\n\n \nline\r\nline",
    "x" * 70_000,
    "very long text " * 20_000,
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "kept",
    "score",
    "position",
    "epoch",
    "ids",
    "_place",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int = 120, lang: str = "aa") -> str:
    """Generate text in a synthetic language, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with newly generated ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"w{rng.getrandbits(40):x}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) pairs."""
    table = _table(list(rows), doc_id=pa.int64(), text=pa.string())
    return spark.createDataFrame(table).repartition(3)


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def write_corpus(data_dir: Path, docs: Sequence[tuple], labels: Sequence[tuple]) -> str:
    """Write documents and labels to `data_dir`, adding `CONFLICTING_COLUMNS` to the documents."""
    table = _table(
        docs, doc_id=pa.int64(), text=pa.string(), lang=pa.string(), source=pa.string()
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(docs), pa.string()))
    pq.write_table(table, data_dir / "documents.parquet")
    labels_table = _table(
        labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def _table(rows: Sequence[tuple], **column_types: pa.DataType) -> pa.Table:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))
