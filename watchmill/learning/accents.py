"""Accent restoration and word segmentation for keywords, learned from accented searches."""

from __future__ import annotations

import unicodedata
from collections import deque
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    log,
    lower,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    trim,
    when,
)

from watchmill.functions.expressions import pushdown_barrier
from watchmill.functions.text import keyword_form
from watchmill.learning.training import holdout_split
from watchmill.operators.lookup import Lookup
from watchmill.operators.sieve import KeyBloomFilter
from watchmill.session import get_shuffle_partitions
from watchmill.workspace import materialize

_MAX_PHRASE_WORDS = 3
# Normalized forms use a 36-character alphabet, so there are under 48,000 phrases up to this length.
_MAX_SHORT_PHRASE_LETTERS = 3


def restore_accents(searches: DataFrame, max_phrase_length: int = 20) -> DataFrame:
    """Predict a ``restored`` spelling for every searched ``form``, using only the normalized form.

    ``known`` is the form's most searched accented spelling, lowercased and NFC-normalized. A
    quarter of the forms that have one are held out as ``test``; forms without one are ``unknown``.

    The model counts phrases of up to three words and ``max_phrase_length`` characters in the known
    spellings of the ``train`` forms. Each form is segmented into the most likely sequence of these
    phrases, and unmatched characters are left unchanged.

    Short phrases are sent to every task. Longer phrases are looked up with a join.
    """
    spellings = _get_known_spellings(searches)
    forms = materialize(spellings.withColumn("id", monotonically_increasing_id()))
    train_df = forms.filter(col("split") == "train")
    lexicon = Lookup(
        _build_phrase_table(train_df, max_phrase_length), "letters", total=F.sum("uses")
    )
    total = lit((lexicon.measures["total"] or 0) + 1)
    cost = log(total / col("uses")).alias("cost")
    is_short = length("letters") <= _MAX_SHORT_PHRASE_LETTERS
    short_rows = (
        lexicon.rows.filter(is_short).select("letters", cost, "phrase").collect()
    )
    short_phrases = {letters: tuple(candidate) for letters, *candidate in short_rows}

    substrings, _ = KeyBloomFilter(lexicon).split(
        _extract_long_substrings(forms, max_phrase_length)
    )
    long_matches = (
        lexicon.attach(substrings, how="inner")
        .repartition(get_shuffle_partitions(searches.sparkSession), "id")
        .groupBy("id")
        .agg(collect_list(struct("end", "size", cost, "phrase")).alias("found"))
    )
    restored = _make_viterbi_decoder(short_phrases, max_phrase_length)(
        "form", "found", log(total / 0.5)
    )
    return forms.join(long_matches, "id", "left").select(
        *spellings.columns, restored.alias("restored")
    )


def _extract_long_substrings(forms: DataFrame, max_phrase_length: int) -> DataFrame:
    """Return each form's long substrings as ``letters``, with their ``end`` position and ``size``."""
    end = col("end")
    size = col("size")
    min_size = lit(_MAX_SHORT_PHRASE_LETTERS + 1)
    return (
        forms.select("id", "form")
        .filter(least(length("form"), lit(max_phrase_length)) >= min_size)
        .repartition(get_shuffle_partitions(forms.sparkSession), "id")
        .withColumn("end", explode(sequence(min_size, length("form"))))
        .withColumn(
            "size", explode(sequence(min_size, least(end, lit(max_phrase_length))))
        )
        .select(
            "id", "end", "size", substr("form", end - size + 1, size).alias("letters")
        )
    )


def _get_known_spellings(searches: DataFrame) -> DataFrame:
    # Spark has no built-in for Unicode composition. This UDF runs once per distinct keyword.
    @arrow_udf("string")
    def accented_spelling_udf(keywords: pa.Array) -> pa.Array:
        def normalize_if_accented(keyword: str) -> str | None:
            decomposed = unicodedata.normalize("NFD", keyword)
            has_accent = any(
                char == "đ" or 0x300 <= ord(char) <= 0x36F for char in decomposed
            )
            return unicodedata.normalize("NFC", keyword) if has_accent else None

        return pa.array(map(normalize_if_accented, keywords.to_pylist()), pa.string())

    spelling = col("spelling")
    known = col("known")
    sort_key = when(spelling.isNotNull(), struct(-col("count"), spelling))
    split = when(known.isNull(), "unknown").otherwise(holdout_split(col("form")))
    return (
        searches.groupBy("keyword")
        .count()
        .withColumn("form", pushdown_barrier(keyword_form(col("keyword"))))
        .filter(col("form") != "")
        .withColumn("spelling", accented_spelling_udf(lower(trim("keyword"))))
        .groupBy("form", "spelling")
        .agg(F.sum("count").alias("count"))
        .groupBy("form")
        .agg(min_by(spelling, sort_key).alias("known"))
        .select("form", split.alias("split"), "known")
    )


def _build_phrase_table(train_df: DataFrame, max_phrase_length: int) -> DataFrame:
    """Map each normalized phrase (``letters``) to its most common spelling and its count (``uses``)."""
    start, size = col("first"), col("size")
    sizes = sequence(lit(1), least(F.size("words") - start + 1, lit(_MAX_PHRASE_WORDS)))
    return (
        train_df.select(F.split("known", " +").alias("words"))
        .withColumn("first", explode(sequence(lit(1), F.size("words"))))
        .withColumn("size", explode(sizes))
        .groupBy(array_join(F.slice("words", start, size), " ").alias("phrase"))
        .count()
        .withColumn("letters", pushdown_barrier(keyword_form(col("phrase"))))
        .filter(length("letters").between(1, max_phrase_length))
        .groupBy("letters")
        .agg(
            min_by("phrase", struct(-col("count"), "phrase")).alias("phrase"),
            F.max("count").alias("uses"),
        )
    )


def _make_viterbi_decoder(
    short_phrases: Mapping[str, tuple[float, str]], max_phrase_length: int
) -> Callable[..., Column]:
    """Build a UDF that finds the lowest-cost segmentation of a form with the Viterbi algorithm.

    The UDF takes a form, its long phrase matches and the cost of an unmatched character. It keeps
    only the best paths to the last ``max_phrase_length`` positions.
    """

    def decode(
        form: str, long_matches: list[dict] | None, unmatched_cost: float
    ) -> str:
        lattice = [{1: (unmatched_cost, char)} for char in form]
        for size in range(1, _MAX_SHORT_PHRASE_LETTERS + 1):
            for end in range(size, len(form) + 1):
                if candidate := short_phrases.get(form[end - size : end]):
                    lattice[end - 1][size] = candidate[0], f" {candidate[1]} "
        for match in long_matches or ():
            lattice[match["end"] - 1][match["size"]] = (
                match["cost"],
                f" {match['phrase']} ",
            )

        best_paths = deque([(0.0, "")], max_phrase_length)
        for candidates in lattice:
            paths = (
                (best_paths[-size], candidate) for size, candidate in candidates.items()
            )
            best_paths.append(
                min((path[0] + cost, path[1] + text) for path, (cost, text) in paths)
            )
        return " ".join(filter(None, best_paths[-1][1].split(" ")))

    @arrow_udf("string")
    def decode_udf(
        forms: pa.Array, long_matches: pa.Array, unmatched_costs: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_pylist() for column in (forms, long_matches, unmatched_costs)
        )
        return pa.array(map(decode, *columns), pa.string())

    return decode_udf
