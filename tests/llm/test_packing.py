import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from greffe.llm.packing import Piece, pack_documents, pack_tiers
from greffe.llm.tokens import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file()


def encode_without_special_tokens(encoder, texts):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_full_text_encoding(name, by_word):
    encoder = TextEncoder.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(0)
    fragments = [
        *"   \n\t\xa0\N{EM SPACE}\u3000\x85\x1f",
        "'s",
        "a",
        "É",
        "12",
        "!",
        "的",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(fragments, k=12)) for _ in range(3000)),
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.encode(pa.array([None, ""])).lengths.tolist() == [0, 0]
    assert bool(encoder.byte_ranks) is by_word
    assert [
        row.tolist() for row in np.split(ids, offsets[1:-1])
    ] == encode_without_special_tokens(encoder, texts)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 100), max_size=40),
    st.sampled_from([(8, 16, 32), (4, 32), (16,)]),
)
def test_packs_every_token_once_with_at_most_one_partial_sequence(lengths, windows):
    sequences = [
        (window, pieces)
        for window, tier in pack_tiers(lengths, windows).items()
        for pieces in tier
    ]
    packed_tokens = sorted(
        (p.document, p.start + n)
        for _, pieces in sequences
        for p in pieces
        for n in range(p.length)
    )
    assert packed_tokens == [
        (document, n) for document, length in enumerate(lengths) for n in range(length)
    ]
    padding = [
        window - sum(piece.length for piece in pieces) for window, pieces in sequences
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_fills_long_windows_from_shorter_tiers_without_unnecessary_splits():
    assert pack_tiers([13, 3, 2, 2, 4], (4, 16)) == {
        16: [[Piece(13, 0, 0), Piece(3, 1, 0)]],
        4: [[Piece(4, 4, 0)], [Piece(2, 3, 0), Piece(2, 2, 0)]],
    }


def test_packed_documents_round_trip_and_steps_are_balanced(spark, encoder):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.choice([2, 9, 25, 300]), rng.choice(list(SYLLABLES)))
        for _ in range(300)
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, "no id")]
    options = {
        "end_id": 1,
        "windows": (32, 64, 128),
        "step_tokens": 512,
        "pool_bytes": 120_000,
    }
    packed_df = pack_documents(make_documents_df(spark, rows), encoder, **options)
    pieces = packed_df.collect()

    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    step_costs = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(
            reconstructed[piece.doc_id, piece.copy, piece.doc_tokens]
        )
        reconstructed[piece.doc_id, piece.copy, piece.doc_tokens] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    expected = [
        (row[0], len(ids) + 1, *ids, 1)
        for row, ids in zip(
            rows, encode_without_special_tokens(encoder, [row[1] for row in rows])
        )
    ]
    assert Counter(
        (key[0], key[2], *ids) for key, ids in reconstructed.items()
    ) == Counter(expected)

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id, piece.window]
        sequence_lengths[piece.sequence_id, piece.window] += piece.length
        step_costs[piece.step_id, piece.window][piece.sequence_id] += piece.length**2
    n_pools = len({piece.sequence_id >> 32 for piece in pieces})
    assert (
        sum(length != window for (_, window), length in sequence_lengths.items())
        <= n_pools
        == 3
    )
    assert (
        sum(window * len(costs) != 512 for (_, window), costs in step_costs.items())
        <= 3 * n_pools
    )
    for (step, window), costs in step_costs.items():
        assert min(costs.values()) >= max(
            step_costs.get((step + 1, window), {}).values(), default=0
        )
    assert collect_sorted_rows(
        pack_documents(
            make_documents_df(spark, rows[::-1]).repartition(5), encoder, **options
        )
    ) == collect_sorted_rows(packed_df)


def test_empty_table_produces_no_pieces(spark, encoder):
    assert pack_documents(make_documents_df(spark, []), encoder, 1).collect() == []
