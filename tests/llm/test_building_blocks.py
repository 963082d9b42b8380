"""The array code inside tasks, against plain versions of the same definitions."""

import itertools
import random
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import build_ngrams, tokenize_words
from watchmill.llm.alignment import Aligner, MatchBlock
from watchmill.llm.languages import viterbi_decode
from watchmill.llm.near_duplicates import draw_weighted_samples
from watchmill.llm.packing import plan_slots
from watchmill.llm.tokens import Encoder, get_default_vocabulary
from watchmill.llm.words import deterministic_random, hash_ngrams, split_words, winnow

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


@deterministic_settings
@given(st.lists(st.text("abAéÉß1 _.\n\0😀", max_size=20), max_size=5))
def test_words_and_their_places(texts):
    words = split_words(texts)
    for number, text in enumerate(texts):
        places = [
            words.characters(number, at, at + 1)
            for at in range(len(tokenize_words(text)))
        ]
        assert [text[start:end].lower() for start, end in places] == tokenize_words(
            text
        )
    plain = [word for text in texts for word in tokenize_words(text)]
    assert len(set(zip(plain, words.hashes, strict=True))) == len(set(plain))
    assert len(set(words.hashes)) == len(set(plain))


def test_each_ideograph_is_a_word():
    words = split_words(["tv節目です ok"])
    assert (words.ends - words.starts).tolist() == [2, 1, 1, 1, 1, 2]


@deterministic_settings
@given(st.lists(st.text("ab ", max_size=30), min_size=1, max_size=4), st.integers(1, 4))
def test_equal_ngrams_have_equal_hashes(texts, size):
    plain = [
        build_ngrams(tokenize_words(text), size) or [tuple(tokenize_words(text))]
        for text in texts
    ]
    hashes, bounds = hash_ngrams(split_words(texts), size)
    assert np.diff(bounds).tolist() == [len(each) for each in plain]
    flat = list(itertools.chain(*plain))
    assert len(set(zip(flat, hashes))) == len(set(flat)) == len(set(hashes))


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=12), max_size=4), st.integers(1, 5)
)
def test_winnowing_picks_the_least_of_each_window(texts, window):
    bounds = np.cumsum([0, *map(len, texts)])
    expected = {
        bound + at
        for bound, values in zip(bounds, texts)
        for first in range(len(values) - window + 1)
        for at in range(first, first + window)
        if values[at] == min(values[first : first + window])
    }
    hashes = np.array(list(itertools.chain(*texts)), np.uint64)
    assert set(winnow(hashes, bounds, window)) == expected


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_the_encoder_gives_the_ids_of_the_tokenizer(file):
    vocabulary = get_default_vocabulary().replace("byte_bpe_50k.json", file)
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary)
    blanks = [chr(point) for point in range(0x3001) if chr(point).isspace()]
    parts = [
        *blanks,
        *" " * 20,
        *"\n\n\n..,,'é1😀節\0",
        "'s",
        "the",
        "Word",
        "<|endoftext|>",
    ]
    chance = random.Random(1)
    for _ in range(20):
        texts = [
            "".join(chance.choices(parts, k=chance.randrange(40))) for _ in range(100)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(texts).to_pylist() == expected


@deterministic_settings
@given(
    st.lists(st.tuples(*[st.integers(-6, 0)] * 3), min_size=1, max_size=6),
    st.integers(1, 7),
)
def test_the_viterbi_path_is_the_best_of_all(steps, penalty):
    def value(path):
        changes = sum(a != b for a, b in itertools.pairwise(path))
        return (
            sum(step[state] for step, state in zip(steps, path, strict=True))
            - penalty * changes
        )

    spans = viterbi_decode(np.array(steps, float).T, penalty, stride=4)
    found = [state for first, end, state in spans for _ in range(first, end)]
    assert value(found) == max(
        map(value, itertools.product(range(3), repeat=len(steps)))
    )


@deterministic_settings
@given(*[st.lists(st.integers(0, 2), max_size=9)] * 2)
def test_a_wide_band_finds_the_best_alignment(text, source):
    table = -np.add.outer(np.arange(len(text) + 1), np.arange(len(source) + 1))
    for i, j in itertools.product(range(len(text)), range(len(source))):
        diagonal = table[i, j] + (1 if text[i] == source[j] else -1)
        table[i + 1, j + 1] = max(diagonal, table[i, j + 1] - 1, table[i + 1, j] - 1)

    aligner = Aligner(edit_cost=1, band=9, max_drop=99)
    blocks = aligner.through(
        np.array([7, *text]), np.array([7, *source]), [MatchBlock(0, 0, 1)]
    )
    edits = sum(a.edits_to(b) for a, b in itertools.pairwise(blocks))
    assert len(blocks) - 1 - edits == table.max()


@deterministic_settings
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_planning_by_counts_is_best_fit_decreasing(histogram):
    free = []
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            tightest = min((space for space in free if space >= length), default=20)
            if tightest < 20:
                free.remove(tightest)
            free.append(tightest - length)

    filled = {}
    for slots in plan_slots(histogram, 20):
        for place in range(slots.end_rank - slots.first_rank):
            sequence, within = divmod(place, slots.per_sequence)
            offset = slots.first_offset + within * slots.length
            assert filled.get(slots.first_sequence + sequence, 0) == offset
            filled[slots.first_sequence + sequence] = offset + slots.length
    assert sorted(20 - size for size in filled.values()) == sorted(free)


def test_the_plan_for_a_huge_corpus_is_small():
    chance = random.Random(1)
    histogram = {
        length: chance.randrange(10**12 // length) for length in range(1, 2049)
    }
    assert len(plan_slots(histogram, 2048)) < 2 * 2048 * 11


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_weighted_samples_agree_as_often_as_the_weights_overlap(spread):
    chance = np.random.default_rng(1)
    one = chance.uniform(1, 20, 300).astype(np.float32)
    other = (one * np.exp(chance.normal(0, spread, 300))).astype(np.float32)
    samples = [
        draw_weighted_samples(deterministic_random(300), weights, 4000)
        for weights in (one, other)
    ]
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert np.mean(samples[0] == samples[1]) == pytest.approx(similarity, abs=0.025)
