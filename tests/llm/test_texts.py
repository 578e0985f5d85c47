import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from greffe.llm.texts import Ragged, batch_by_size, hash_words, build_shingle_sets

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é\n\x0b\x00\xa0", max_size=60), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def rows(ragged):
    return [row.tolist() for row in np.split(ragged.values, ragged.offsets[1:-1])]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    word_hashes = rows(hash_words(pa.array(["sliced off", *texts], pa.string())[1:]))
    pairs = {
        pair
        for text, hashes in zip(texts, word_hashes)
        for pair in zip(words_of(text), hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * 41,
        "a" * 40,
        *("a" * position + "b" + "a" * (40 - position) for position in range(41)),
    ]
    assert len(set(hash_words(pa.array([" ".join(words)])).values)) == len(words)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_set_overlap_matches_word_ngram_overlap(texts, width):
    ngrams = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in map(words_of, texts)
    ]
    shingles = rows(build_shingle_sets(hash_words(pa.array(texts, pa.string())), width))
    assert list(map(len, shingles)) == list(map(len, ngrams))
    assert [len({*a} & {*b}) for a in shingles for b in shingles] == [
        len(a & b) for a in ngrams for b in ngrams
    ]


def test_ragged_array_round_trips_through_binary():
    ragged = Ragged(np.arange(5, dtype=np.uint64), np.array([0, 2, 2, 5]))
    assert rows(Ragged.from_binary(ragged.to_binary()[1:], np.uint64)) == [
        [],
        [2, 3, 4],
    ]
    assert ragged.sum_rows(ragged.values).tolist() == [1, 0, 9]


def test_oversized_item_gets_its_own_batch():
    batches = batch_by_size(np.array([2, 3, 9, 1, 0, 0, 0]), max_size=5, max_items=3)
    assert list(batches) == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]
