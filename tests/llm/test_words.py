"""Words, grams and token sets as tasks compute them."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import extract_shingles, extract_words
from tidetable.llm import token_sets
from tidetable.llm.ragged import RaggedArray, split_by_weight, sliding_argmin
from tidetable.llm.words import hash_shingles, hash_words, mix64

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)
TEXTS = st.lists(st.none() | st.text("aAbé\x00 \n\x0b", max_size=60), max_size=8)


def ragged_to_lists(ragged):
    return ragged.to_arrow().to_pylist()


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts):
    hashed = ragged_to_lists(
        hash_words(RaggedArray.of_texts(pa.array(texts, pa.string())))
    )
    pairs = {
        pair
        for text, hashes in zip(texts, hashed, strict=True)
        for pair in zip(extract_words(text), hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_shingles_stay_within_their_text(texts):
    shingles = hash_shingles(
        hash_words(RaggedArray.of_texts(pa.array(texts, pa.string()))), 3
    )
    assert [len(set(row)) for row in ragged_to_lists(shingles)] == [
        len(extract_shingles(x, 3)) for x in texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 12))
def test_each_window_chooses_its_leftmost_least_hash(values, width):
    windows = [values[at : at + width] for at in range(len(values) - width + 1)]
    expected = [at + window.index(min(window)) for at, window in enumerate(windows)]
    assert sliding_argmin(np.array(values, np.uint64) << 32, width).tolist() == expected


@HYPOTHESIS_SETTINGS
@given(*[st.integers(1, 500)] * 3)
def test_signatures_never_overstate_how_much_two_sets_differ(left, right, shift):
    tokens = np.concatenate([np.arange(left), shift + np.arange(right)]).astype(
        np.uint64
    )
    sets = RaggedArray.of_sizes(mix64(tokens), np.array([left, right]))
    table = token_sets.SignatureTable(
        token_sets.compute_signatures(sets).values, sets.sizes
    )
    differing = len(set(range(left)) ^ set(range(shift, shift + right)))
    assert table.distance(np.array([0]), np.array([1]))[0] <= differing


def test_an_item_heavier_than_the_limit_is_a_portion_of_its_own():
    cut = split_by_weight(np.array([2, 3, 9, 0, 1, 4]), 5)
    assert [(part.start, part.stop) for part in cut] == [(0, 2), (2, 3), (3, 6)]
