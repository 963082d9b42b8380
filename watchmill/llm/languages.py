"""Document-level and span-level language identification.

A word's script rules out the languages that do not use it. The remaining languages score the word
by its character n-grams, and Viterbi decoding labels the words of a text jointly, with a penalty
for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from watchmill.errors import ConfigurationError
from watchmill.llm.batches import (
    limit_arrow_batch_size,
    make_text_udf,
    release_memory,
    iter_text_slices,
)
from watchmill.llm.words import WordBatch, hash_ranges, concat_ranges, split_words

UNDETERMINED = "und"

# Unicode ranges of the major scripts, as inclusive (first, last) code points.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_SIZES = (2, 4)
_MIN_SCRIPT_SHARE = 0.01
# Interpolation weight of the cross-language average in each language's feature frequencies.
_SMOOTHING = 0.05
# A word's n-grams overlap, so their sum overstates the evidence and is scaled down. The cap stops
# a single long word, such as an address, from starting a new span.
_FEATURE_WEIGHT = 1 / 3
_MAX_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4

_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


@dataclass(frozen=True)
class _Vocabulary:
    """The distinct words in a batch of texts. ``entries`` maps each token to its vocabulary index.

    For each entry, ``feature_starts`` is its offset into ``features`` and ``scripts`` is the script
    of its first letter.
    """

    entries: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray
    features: np.ndarray
    feature_starts: np.ndarray


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language feature log frequencies and a mask of the scripts each language uses."""

    languages: tuple[str, ...]
    log_frequencies: np.ndarray
    writes: np.ndarray

    def label(self, texts: Sequence[str], switch_penalty: float) -> list[tuple]:
        """Return the predicted language, score and spans for each text."""
        words = split_words(texts)
        if not self.languages or not len(words.hashes):
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        vocabulary = _build_vocabulary(words)
        candidates = self.writes[:, vocabulary.scripts] & (vocabulary.letters > 0)
        scores = self._scores(vocabulary, candidates)

        def predict(text_idx: int) -> tuple:
            entries = vocabulary.entries[words.of(text_idx)]
            letter_counts = vocabulary.letters[entries]
            if not letter_counts.any():
                return UNDETERMINED, 0.0, []
            has_script = (
                np.bincount(vocabulary.scripts[entries], letter_counts, _NUM_SCRIPTS)
                > 0
            )
            is_eligible = self.writes[:, has_script].any(axis=1)
            states = np.flatnonzero(is_eligible) if is_eligible.any() else [0]
            word_scores = scores.take(entries, axis=1)[states]
            spans = viterbi_decode(word_scores, switch_penalty)
            labels = np.repeat(
                [span[2] for span in spans], [end - start for start, end, _ in spans]
            )
            dominant = np.bincount(labels, letter_counts).argmax()
            is_dominant = (labels == dominant) & candidates[states[dominant], entries]
            evidence = word_scores.sum(axis=1, where=is_dominant, dtype=float)
            probability = np.exp(evidence[dominant] - np.logaddexp.reduce(evidence))
            names = [self.languages[state] for state in states]
            return (
                names[dominant],
                float(
                    probability * letter_counts[is_dominant].sum() / letter_counts.sum()
                ),
                [
                    (*words.characters(text_idx, start, end), names[state])
                    for start, end, state in spans
                ],
            )

        return [predict(text_idx) for text_idx in range(len(texts))]

    def _scores(self, vocabulary: _Vocabulary, candidates: np.ndarray) -> np.ndarray:
        """Return a (language, entry) score matrix. Numbers and unknown scripts always score 0."""
        log_likelihoods = [
            np.add.reduceat(log_freqs[vocabulary.features], vocabulary.feature_starts)
            for log_freqs in self.log_frequencies
        ]
        scores = np.stack(log_likelihoods) * _FEATURE_WEIGHT
        scores[~candidates] = np.finfo(np.float32).min
        scores = np.maximum(scores - scores.max(axis=0), -_MAX_EVIDENCE)
        scores[~candidates & candidates.any(axis=0)] = _EXCLUDED_SCORE
        return scores


def train_language_profiles(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Train language profiles from the rows with a non-null ``text`` and ``lang``.

    The profiles take one megabyte per language regardless of corpus size. Languages whose examples
    contain no letters are skipped. Raises ``ConfigurationError`` if there are more than
    ``max_languages`` distinct labels.
    """
    examples_df = labelled_df.select(col("lang").cast("string"), "text").dropna()
    if labelled_df.select("lang").dropna().distinct().count() > max_languages:
        raise ConfigurationError(f"The labels name more than {max_languages} languages")
    limit_arrow_batch_size(labelled_df.sparkSession)
    totals = (
        examples_df.mapInArrow(_count_features, "lang string, slot int, count bigint")
        .groupBy("lang", "slot")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_FEATURES + _NUM_SCRIPTS), np.float32)
    row_indices = pc.index_in(totals["lang"], pa.array(languages, totals["lang"].type))
    counts[row_indices.to_numpy(), totals["slot"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    feature_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts, [_NUM_FEATURES], axis=1)
    )
    mean_freqs = (feature_freqs.sum(axis=0) + _SMOOTHING / _NUM_FEATURES) / max(
        len(languages), 1
    )
    smoothed = (1 - _SMOOTHING) * feature_freqs + _SMOOTHING * mean_freqs
    return LanguageProfiles(
        tuple(languages), np.log(smoothed), script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, based only on each row's full ``text``.

    ``spans`` lists the ``start`` and ``end`` code point offsets and the ``lang`` of each
    single-language segment. ``lang_pred`` is the language with the most letters, with ties broken
    by name. ``score`` is that language's fraction of all letters, multiplied by its probability on
    those letters relative to the other languages.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    profiles are empty. Texts in an unknown script get the first language and score 0. Duplicate
    rows get the same prediction. Existing columns with any of the three output names are replaced;
    all others are preserved.
    """
    prediction = make_text_udf(
        lambda texts: profiles.label(texts, switch_penalty), _PREDICTION_SCHEMA
    )("text")
    base_df = documents.drop("lang_pred", "score", "spans")
    return base_df.select(
        "*", inline(array(prediction)).alias("lang_pred", "score", "spans")
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows predicted to be in one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all languages in ``profiles``.
    """
    scored_df = identify_languages(
        documents.select("text", struct("*").alias("row")), profiles
    )
    is_allowed = col("lang_pred").isin(
        list(profiles.languages if languages is None else languages)
    )
    return scored_df.filter(is_allowed & (col("score") >= min_score)).select("row.*")


def viterbi_decode(
    scores: np.ndarray, penalty: float, stride: int = 512
) -> list[tuple[int, int, int]]:
    """Return the Viterbi path through ``scores[state, step]`` as (start, end, state) spans.

    Every state transition costs the same ``penalty``. A state's value at a step is therefore its
    cumulative score plus a running maximum over its possible entry steps, which can be vectorized
    over ``stride`` steps at a time. Each iteration allows one more transition, and iterations
    repeat until convergence.
    """
    num_states, num_steps = scores.shape
    cum_scores = np.cumulative_sum(scores, axis=1, dtype=float, include_initial=True)
    best_entry = np.empty((num_states, num_steps))
    best_scores = np.full(num_steps + 1, -np.inf)
    carry = np.zeros(num_states)
    for start in range(0, num_steps, stride):
        end = min(start + stride, num_steps)
        before = slice(start, end)
        after = slice(start + 1, end + 1)
        while True:
            entry_scores = best_scores[before] - penalty - cum_scores[:, before]
            entry_scores[:, 0] = np.maximum(entry_scores[:, 0], carry)
            np.maximum.accumulate(entry_scores, axis=1, out=best_entry[:, before])
            new_scores = (best_entry[:, before] + cum_scores[:, after]).max(axis=0)
            if (new_scores == best_scores[after]).all():
                break
            best_scores[after] = new_scores
        carry = best_entry[:, end - 1]

    spans, end = [], num_steps
    while end:
        state = int((best_entry[:, end - 1] + cum_scores[:, end]).argmax())
        start = int(best_entry[state, :end].searchsorted(best_entry[state, end - 1]))
        spans.append((start, end, state))
        end = start
    return spans[::-1]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts by language, with one slot per feature and then one per script."""
    num_slots = _NUM_FEATURES + _NUM_SCRIPTS
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(num_slots, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = split_words(texts)
                if not len(words.hashes):
                    continue
                vocabulary = _build_vocabulary(words)
                lang_counts = counts[language.as_py()]
                word_counts = np.bincount(vocabulary.entries) * (vocabulary.letters > 0)
                sizes = np.diff(
                    vocabulary.feature_starts, append=len(vocabulary.features)
                )
                np.add.at(
                    lang_counts, vocabulary.features, np.repeat(word_counts, sizes)
                )
                np.add.at(lang_counts, _NUM_FEATURES + vocabulary.scripts, word_counts)
    release_memory()
    for language, lang_counts in counts.items():
        slots = np.flatnonzero(lang_counts).astype(np.int32)
        lang_column = pa.repeat(language, len(slots))
        yield pa.record_batch(
            {"lang": lang_column, "slot": slots, "count": lang_counts[slots]}
        )


def _build_vocabulary(words: WordBatch) -> _Vocabulary:
    encoded = pa.array(words.hashes).dictionary_encode()
    entries = encoded.indices.to_numpy().astype(np.intp)
    token_idx = np.empty(len(encoded.dictionary), np.intp)
    token_idx[entries] = np.arange(len(entries))

    # Concatenate the code points of the distinct words, with a 0 separator before and after each.
    sizes = (words.ends - words.starts)[token_idx] + 1
    separators = np.cumulative_sum(sizes, include_initial=True)
    code_points = np.append(
        words.points[concat_ranges(words.starts[token_idx] - 1, sizes)], np.uint32(0)
    )
    code_points[separators] = 0

    script_ids = _build_script_lookup(code_points)[code_points]
    letter_positions = np.append(np.flatnonzero(script_ids >= 0), len(code_points) - 1)
    first_letters = np.searchsorted(letter_positions, separators)

    # Features are the n-grams at every position. The longest n-gram at a word's first position is
    # replaced by the whole word.
    starts = np.arange(len(code_points) - 1)
    word_ends = np.repeat(separators[1:] + 1, sizes)
    ends = np.minimum([starts + size for size in _NGRAM_SIZES], word_ends)
    ends[-1, separators[:-1]] = separators[1:] + 1
    hashes = hash_ranges(code_points + 1, starts, ends).T.ravel()
    return _Vocabulary(
        entries=entries,
        letters=np.diff(first_letters),
        scripts=script_ids[letter_positions[first_letters[:-1]]].clip(0),
        features=(hashes >> (64 - _FEATURE_BITS)).astype(np.intp),
        feature_starts=separators[:-1] * len(_NGRAM_SIZES),
    )


def _build_script_lookup(code_points: np.ndarray) -> np.ndarray:
    """Build a lookup table from the given code points to script ids.

    Letters outside ``SCRIPT_RANGES`` map to the last id, and non-letters map to -1.
    """
    distinct_points = np.flatnonzero(np.bincount(code_points)).tolist()
    table = np.full(distinct_points[-1] + 1, _NUM_SCRIPTS - 1)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[[point for point in distinct_points if not chr(point).isalpha()]] = -1
    return table
