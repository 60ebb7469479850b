"""Rule-based quality filtering as a short-circuit cascade.

Each rule's cost and rejection rate are measured on a sample. The rules then run in descending order
of rejections per second, and evaluation stops at the first rule that rejects a text. The order
affects the cost and which rule is reported, but never whether a text is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelake.llm.chunks import Columns, map_chunks, map_texts
from wirelake.llm.corpus import sanitized_text

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITE_SPACE = b" \t\n\v\f\r"
_BULLETS = tuple(bullet.encode() for bullet in "-*•‣◦▪")
_ELLIPSES = (b"...", "…".encode())


class TextMetrics:
    """A text, its UTF-8 encoded words and lines, and the base metrics computed for every text."""

    def __init__(self, text: str) -> None:
        data = text.encode()
        self.text = text
        self.words = data.split()
        self.lines = [line for line in data.split(b"\n") if line.strip()]
        self.n_words = len(self.words)
        self.word_chars = len(text) - _count_bytes(data, _WHITE_SPACE)
        self.n_symbols = _count_bytes(data, SYMBOLS)
        self.n_dup_lines = len(self.lines) - len(set(self.lines))
        self.n_repeat_words = _count_repeated_words(self.words)
        self.base_failed = (
            self.n_words < MIN_WORDS
            or 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        )


def _count_bytes(data: bytes, target_bytes: bytes) -> int:
    return len(data) - len(data.translate(None, target_bytes))


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(
        zip(*(words[shift:] for shift in range(REPEAT_WINDOW)), strict=False)
    )
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    starts = list(
        compress(range(len(windows)), (counts[window] > 1 for window in windows))
    )
    return REPEAT_WINDOW + sum(min(b - a, REPEAT_WINDOW) for a, b in pairwise(starts))


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose `measure` is below `low` or above `high`.

    Rules only run on texts that pass the base rules, so `words` and `lines` are never empty.
    """

    name: str
    measure: Callable[[TextMetrics], float]
    low: float = -np.inf
    high: float = np.inf

    def rejects(self, text: TextMetrics) -> bool:
        return not self.low <= self.measure(text) <= self.high


def _matching_fraction(
    items: Sequence[bytes], predicate: Callable[[bytes], bool]
) -> float:
    return sum(map(predicate, items)) / len(items)


def _has_letter(word: bytes) -> bool:
    return word.isalpha() or any(map(str.isalpha, word.decode()))


def _top_bigram_fraction(text: TextMetrics) -> float:
    """Return the fraction of words in repeats of the most frequent bigram."""
    return 2 * (max(Counter(pairwise(text.words)).values()) - 1) / text.n_words


# Most thresholds come from Rae et al., "Scaling Language Models" (2021), appendix A.
DEFAULT_RULES = (
    Rule(
        "mean_word_length", lambda text: text.word_chars / text.n_words, low=3, high=10
    ),
    Rule("symbols_per_word", lambda text: text.n_symbols / text.n_words, high=0.1),
    Rule("duplicate_lines", lambda text: text.n_dup_lines / len(text.lines), high=0.3),
    Rule(
        "words_with_letters",
        lambda text: _matching_fraction(text.words, _has_letter),
        low=0.7,
    ),
    Rule(
        "upper_case_words",
        lambda text: _matching_fraction(text.words, bytes.isupper),
        high=0.5,
    ),
    Rule("top_bigram", _top_bigram_fraction, high=0.2),
    Rule(
        "bullet_lines",
        lambda text: _matching_fraction(
            text.lines, lambda line: line.lstrip().startswith(_BULLETS)
        ),
        high=0.9,
    ),
    Rule(
        "ellipsis_lines",
        lambda text: _matching_fraction(
            text.lines, lambda line: line.rstrip().endswith(_ELLIPSES)
        ),
        high=0.3,
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean runtime over the sampled texts that passed the base rules."""

    rule: Rule
    rejection_rate: float
    seconds: float


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 5000
) -> list[RuleEstimate]:
    """Profile the rules on about `sample_rows` texts and sort by descending rejections per second.

    Rejection counts are smoothed by adding 0.5, so rules that rejected nothing are ordered by cost.
    If there are no texts to profile, the input order is preserved.
    """

    def profile_chunk(chunk: pa.RecordBatch) -> Columns:
        metrics = map(TextMetrics, chunk["text"].to_pylist())
        texts = [text for text in metrics if not text.base_failed]
        rejected, nanoseconds = np.zeros((2, len(rules)), np.int64)
        for rule_idx, rule in enumerate(rules if texts else ()):
            start_ns = time.perf_counter_ns()
            rejected[rule_idx] = sum(map(rule.rejects, texts))
            nanoseconds[rule_idx] = time.perf_counter_ns() - start_ns
        return {
            "place": np.arange(len(rules)),
            "texts": np.full(len(rules), len(texts)),
            "rejected": rejected,
            "nanoseconds": nanoseconds,
        }

    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select("text").sample(fraction, seed=0).select(sanitized_text())
    chunk_stats = map_chunks(
        sample, profile_chunk, "place long, texts long, rejected long, nanoseconds long"
    )
    rule_stats = chunk_stats.groupBy("place").agg(
        F.sum("texts"), F.sum("rejected"), F.sum("nanoseconds")
    )
    totals = {rule_idx: stats for rule_idx, *stats in rule_stats.collect()}

    def build_estimate(rule_idx: int) -> RuleEstimate:
        n_texts, n_rejected, nanoseconds = totals.get(rule_idx, (0, 0, 0))
        seconds = max(nanoseconds, 1) / 1e9 / max(n_texts, 1)
        return RuleEstimate(
            rules[rule_idx], (n_rejected + 0.5) / (n_texts + 1), seconds
        )

    estimates = map(build_estimate, range(len(rules)))
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection_rate / estimate.seconds
    )


def apply_cascade(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each document's `METRIC_COLUMNS`, `base_failed`, `kept` and `rejected_by`.

    * `word_chars`: code points in words. `n_symbols`: characters in `SYMBOLS`.
    * `n_dup_lines`: non-blank lines that duplicate an earlier line.
    * `n_repeat_words`: words within five-word windows that occur more than once.
    * `base_failed`: fewer than 10 words or over 20% repeated words, so null and empty texts fail.
    * `rejected_by`: the first rule that rejects the document, or null if it is kept.
    """

    def find_first_failed_rule(text: TextMetrics) -> str | None:
        if text.base_failed:
            return "base"
        return next((rule.name for rule in rules if rule.rejects(text)), None)

    def evaluate_rules(texts: pa.Array) -> Columns:
        metrics = [TextMetrics(text) for text in texts.to_pylist()]
        rejected_by = pa.array(map(find_first_failed_rule, metrics), pa.string())
        metric_arrays = {
            name: np.array([getattr(text, name) for text in metrics])
            for name in (*METRIC_COLUMNS, "base_failed")
        }
        return {
            **metric_arrays,
            "kept": rejected_by.is_null(),
            "rejected_by": rejected_by,
        }

    metrics_schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    status_schema = "base_failed boolean, kept boolean, rejected_by string"
    return map_texts(docs, evaluate_rules, f"{metrics_schema}, {status_schema}")


def check_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 5000
) -> DataFrame:
    """Order the rules by profiling a sample of `docs`, then run `apply_cascade` on all documents."""
    return apply_cascade(
        docs, [estimate.rule for estimate in estimate_rules(docs, rules, sample_rows)]
    )
