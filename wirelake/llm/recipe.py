"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2

from wirelake.llm.byte_bpe import BytePairCodec, encode_and_decode
from wirelake.llm.corpus import in_fold, read_documents, read_labels, tokenizer_file
from wirelake.llm.curriculum import Scheduler, schedules_round_robin
from wirelake.llm.toxicity import Lexicon, learn_lexicon

# Folds held out from training, as (fold index, number of folds).
LABEL_TEST_FOLD = (0, 5)
LANGUAGE_TEST_FOLD = (2, 4)

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

STORE_TOKENIZER_FILE = "byte_bpe_50k.json"
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def build_curriculum() -> Scheduler:
    """Build schedules with mean weights of 1 (decreasing), 2 (peaking halfway) and 3 (increasing)."""
    return schedules_round_robin([1.5, 0.5], [1, 3, 1], [1.5, 4.5])


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the test fold."""
    return read_labels(spark, data_dir).filter(~in_fold(*LABEL_TEST_FOLD))


def build_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Extend the default lexicon with terms learned from the training labels."""
    return learn_lexicon(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )


def tokenize_and_verify(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each row's `n_tokens`, digests of its ids and decoded text, `ids` and `keep_cols`."""
    codec = BytePairCodec.from_file(tokenizer_file(BPE_RANKS_FILE))
    return encode_and_decode(docs, codec, keep_cols).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        *keep_cols,
    )
