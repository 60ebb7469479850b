"""Toxicity scoring with a weighted lexicon.

Texts and terms share the same normalization, which undoes obfuscation with homoglyphs, leetspeak
and invisible characters. A single Aho-Corasick automaton then matches all terms and allowlisted
phrases. The weights of terms outside those phrases are summed and normalized by text length.
"""

import math
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_or,
    col,
    exp,
    least,
    log,
    when,
)

from wirelake.lake.scratch import materialize
from wirelake.llm.arrays import (
    GOLDEN_GAMMA,
    SPACE,
    Words,
    to_code_points,
    filter_values,
    map_code_points,
    find_run_starts,
    mix64,
    collapse_spaces,
)
from wirelake.llm.chunks import Columns, iter_chunks, map_chunks, map_texts
from wirelake.llm.corpus import sample_labelled_docs, sanitized_text

# Cyrillic and Greek letters that look like Latin ones, and leetspeak digits.
HOMOGLYPHS = {
    **dict(zip("авсԁеһніјкӏморԛѕтԝху", "abcdehhijklmopqstwxy", strict=True)),
    **dict(zip("αβεικορτυνχ", "abeikoptuvx", strict=True)),
    **dict(zip("0134578", "oieastb", strict=True)),
}
# Symbols that are treated as letters only when followed by a letter.
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

# Common English insults, weighted by confidence of abusive intent. A trailing * matches any suffix.
COMMON_INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "dumbass*": 1.0,
    "fuck*": 0.8,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "kill yourself": 3.0,
    "loser": 0.6,
    "moron*": 1.0,
    "piece of shit": 1.5,
    "scum": 0.8,
    "scumbag*": 1.0,
    "shut up": 0.4,
    "stupid": 0.6,
}
# Phrases in which a term is not abusive.
ALLOWED_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "loser bracket",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash can",
)

_DROP_MARKER = 0
_COMBINING_MARKS = range(0x300, 0x370)
_MAX_CONSECUTIVE_SYMBOLS = 3
_STEM_LENGTHS = (5, 6, 7)
_ALL_DOCUMENTS_KEY = "*"
_CONTEXT_BITS = 64
_CONTEXT_DISTANCE = 8

# Training compares two hypotheses per term: its documents are toxic at the base rate, or at the rate
# below. The priors are the probabilities that an arbitrary term and a seed term are abusive.
_TOXIC_RATE_GIVEN_ABUSE = 0.85
_PRIOR, _PRIOR_IF_LISTED = 0.001, 0.95


def _normalize_char(character: str) -> int:
    if unicodedata.category(character) == "Cf" or ord(character) in _COMBINING_MARKS:
        return _DROP_MARKER
    normalized = unicodedata.normalize("NFKC", character)[0].lower()[0]
    normalized = HOMOGLYPHS.get(normalized, normalized)
    return (
        ord(normalized)
        if unicodedata.category(normalized)[0] in "LMN"
        or normalized in SYMBOL_SUBSTITUTIONS
        else SPACE
    )


def normalize_texts(texts: pa.Array) -> list[str]:
    """Normalize each text to lowercase words, with a single space between them and at both ends.

    Precomposed accents are preserved because they distinguish words in many languages.
    """
    code_points, offsets = to_code_points(texts)
    code_points = map_code_points(code_points, _normalize_char, "<u4")
    code_points, offsets = filter_values(
        code_points, offsets, code_points != _DROP_MARKER
    )
    symbol_indices = np.flatnonzero(
        np.logical_or.reduce(
            [code_points == ord(symbol) for symbol in SYMBOL_SUBSTITUTIONS]
        )
    )
    letters = map_code_points(
        code_points[symbol_indices],
        lambda symbol: ord(SYMBOL_SUBSTITUTIONS[symbol]),
        "<u4",
    )
    code_points[symbol_indices] = SPACE
    for _ in range(_MAX_CONSECUTIVE_SYMBOLS):
        code_points[symbol_indices] = np.where(
            code_points[symbol_indices + 1] != SPACE, letters, SPACE
        )
    code_points, offsets = collapse_spaces(code_points, offsets)
    joined = code_points.tobytes().decode("utf-32-le")
    return [joined[start:end] for start, end in zip(offsets, offsets[1:], strict=False)]


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases and scoring parameters.

    A text's density is its total term weight / (word count + `extra_words`). The smoothing stops one
    mild term from flagging a short text. The score rises from 0 and is 0.5 at `toxic_density`.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    toxic_density: float = 0.005
    extra_words: int = 100


DEFAULT_LEXICON = Lexicon(COMMON_INSULTS, ALLOWED_PHRASES)


def _pattern(term: str) -> str:
    """Return a term's search pattern for normalized text, where spaces mark word boundaries."""
    (normalized,) = normalize_texts(pa.array([term]))
    return normalized.rstrip(" ") if term.endswith("*") else normalized


class _Matcher:
    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        for term, weight in (
            *lexicon.terms.items(),
            *dict.fromkeys(lexicon.exceptions).items(),
        ):
            pattern = _pattern(term)
            # The digit 1 is normalized to "i", but is also used in place of "l".
            for spelling in (
                {pattern, pattern.replace("l", "i")} if pattern.strip() else ()
            ):
                self._automaton.add_word(spelling, (len(spelling), weight))
        self._automaton.make_automaton()

    def measure(self, texts: pa.Array) -> Columns:
        normalized = normalize_texts(texts)
        weights = [self._weights(text) for text in normalized]
        total_weights = np.array([math.fsum(text_weights) for text_weights in weights])
        smoothed_lengths = (
            np.array([text.count(" ") - 1 for text in normalized])
            + self._lexicon.extra_words
        )
        density = total_weights / np.maximum(smoothed_lengths, 1)
        return {
            "score": density / (density + self._lexicon.toxic_density),
            "n_terms": np.array(list(map(len, weights))),
        }

    def _weights(self, text: str) -> list[float]:
        """Return the highest term weight per start position, skipping terms in allowlisted phrases."""
        hits = self._automaton.iter(text) if len(self._automaton) else ()
        spans = [
            (end - length, weight is not None, end, weight)
            for end, (length, weight) in hits
        ]
        weight_by_start, allowed_end = {}, -1
        for start, is_term, end, weight in sorted(spans):
            if not is_term:
                allowed_end = max(allowed_end, end)
            elif end > allowed_end:
                weight_by_start[start] = max(weight, weight_by_start.get(start, 0))
        return list(weight_by_start.values())


def score_toxicity(docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Return each document's `score` and match count `n_terms`. Both are 0 for null or empty text."""
    return map_texts(docs, _Matcher(lexicon).measure, "score double, n_terms long")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below `threshold`, including null and empty texts, with all their columns."""
    matcher = _Matcher(lexicon)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        scores = [matcher.measure(chunk["text"])["score"] for chunk in chunks]
        return pa.array(np.concatenate([[], *scores]))

    return docs.filter(score(sanitized_text()) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    seed_lexicon: Lexicon = DEFAULT_LEXICON,
    max_rows: int = 50_000,
    min_weight: float = 0.25,
) -> Lexicon:
    """Extend `seed_lexicon` with words and stems that predict `label_col` in up to `max_rows` docs.

    A term's weight is the probability that it is abusive times the fraction of its documents that
    are toxic. Its toxic document count is capped at its number of distinct contexts in them;
    otherwise every rare word in a heavily duplicated toxic text would be learned. Seed terms that
    occur in the sample are reweighted. Returns `seed_lexicon` unless both classes are present.
    """
    seed_terms = {
        _pattern(term).strip() + "*" * term.endswith("*"): term
        for term in seed_lexicon.terms
    }
    term = col("term")
    toxic = col("toxic")
    clean = col("clean")
    sample = sample_labelled_docs(docs, labels, label_col, max_rows)
    # Estimate the number of distinct contexts from the bitmap with linear counting.
    n_contexts = F.round(
        -_CONTEXT_BITS * log(1 - bit_count(bit_or("seen")) / _CONTEXT_BITS)
    )
    schema = "term string, toxic long, clean long, seen long"
    counts = materialize(
        map_chunks(sample, _count_terms, schema, chunk_bytes=2**22)
        .groupBy("term")
        .agg(
            least(F.sum(toxic), n_contexts).alias("toxic"), F.sum(clean).alias("clean")
        )
        .filter((toxic > clean) | term.isin(_ALL_DOCUMENTS_KEY, *seed_terms))
    )
    totals = counts.filter(term == _ALL_DOCUMENTS_KEY).first()
    if not (totals and totals.toxic and totals.clean):
        return seed_lexicon

    base_rate = totals.toxic / (totals.toxic + totals.clean)
    rate_given_abuse = max(_TOXIC_RATE_GIVEN_ABUSE, (1 + base_rate) / 2)
    prior = when(term.isin(list(seed_terms)), _PRIOR_IF_LISTED).otherwise(_PRIOR)
    log_likelihood_ratio = toxic * math.log(
        rate_given_abuse / base_rate
    ) + clean * math.log((1 - rate_given_abuse) / (1 - base_rate))
    posterior = prior / (prior + (1 - prior) * exp(-log_likelihood_ratio))
    weights = counts.select(
        term, (posterior * (toxic + 1) / (toxic + clean + 1)).alias("weight")
    )
    learned_terms = dict(
        weights.filter((col("weight") >= min_weight) | term.isin(*seed_terms)).collect()
    )
    unseen_terms = {
        term: seed_lexicon.terms[term]
        for normalized, term in seed_terms.items()
        if normalized not in learned_terms
    }
    selected_terms = {
        term: weight
        for term, weight in sorted(learned_terms.items())
        if weight >= min_weight
    }
    return replace(seed_lexicon, terms=unseen_terms | selected_terms)


def _count_terms(chunk: pa.RecordBatch) -> Columns:
    """Count each term's `toxic` and `clean` documents, with a `seen` bitmap of its toxic contexts."""
    normalized = pa.array(
        [text.strip(" ") or None for text in normalize_texts(chunk["text"])],
        pa.string(),
    )
    words = pc.split_pattern(normalized, " ")
    labels = chunk["label"].to_numpy()
    doc_indices = words.value_parent_indices().to_numpy()
    context_bits = labels[doc_indices].astype(np.int64) << _hash_contexts(
        Words(normalized), doc_indices
    )

    terms = [pa.array([_ALL_DOCUMENTS_KEY])]
    counts = [np.bincount(labels, minlength=2)]
    bitmaps = [[-1]]
    for vocabulary, codes, positions in _term_occurrences(words.flatten()):
        terms.append(vocabulary)
        bitmaps.append(np.zeros(len(vocabulary), np.int64))
        toxic_indices = np.flatnonzero(context_bits[positions])
        np.bitwise_or.at(
            bitmaps[-1], codes[toxic_indices], context_bits[positions[toxic_indices]]
        )
        term_doc_pairs = np.sort(
            codes.astype(np.int64) * chunk.num_rows + doc_indices[positions]
        )
        codes, term_doc_indices = np.divmod(
            term_doc_pairs[find_run_starts(term_doc_pairs)], chunk.num_rows
        )
        counts.append(
            np.bincount(
                2 * codes + labels[term_doc_indices], minlength=2 * len(vocabulary)
            )
        )
    clean, toxic = np.concatenate(counts).reshape(-1, 2).T
    term_stats = {"toxic": toxic, "clean": clean, "seen": np.concatenate(bitmaps)}
    return {"term": pa.concat_arrays(terms), **term_stats}


def _hash_contexts(words: Words, doc_indices: np.ndarray) -> np.ndarray:
    """Bucket each word by hashing two words in its text far enough away to avoid fixed phrases."""
    hashes = words.hashes()
    positions = np.arange(len(doc_indices))
    before = np.maximum(positions - _CONTEXT_DISTANCE, words.offsets[doc_indices])
    after = np.minimum(
        positions + _CONTEXT_DISTANCE, words.offsets[doc_indices + 1] - 1
    )
    return (mix64(hashes[before] * GOLDEN_GAMMA + hashes[after]) % _CONTEXT_BITS).view(
        np.int64
    )


def _term_occurrences(
    words: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (vocabulary, term codes, word positions) for whole words and for each stem length."""
    words = words.dictionary_encode()
    codes = words.indices.to_numpy()
    yield words.dictionary, codes, np.arange(len(codes))
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.dictionary, 0, length), "*", ""
        )
        long_enough = pc.greater_equal(pc.utf8_length(words.dictionary), length)
        stems = pc.if_else(long_enough, stems, None).dictionary_encode()
        stem_codes = stems.indices.fill_null(-1).to_numpy().take(codes)
        yield stems.dictionary, stem_codes[stem_codes >= 0], np.flatnonzero(
            stem_codes >= 0
        )
