from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from annals.llm.packing import HarmonicPacker, Piece, pack_sequences, explode_pieces
from annals.llm.tokens import resolve_tokenizer_path
from tests.helpers import to_multiset, get_physical_plan
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, documents, unpack_token_ids, generate_text

BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"


def pack(packer, lengths):
    return list(
        packer.pack(
            Piece(doc_id, 0, n, np.arange(n)) for doc_id, n in enumerate(lengths)
        )
    )


def test_size_class_packs_fixed_number_of_pieces_per_sequence():
    sequences = pack(
        HarmonicPacker(12, classes=5, slack=1), [7, 5, 4, 3, 6, 4, 3, 3, 4, 3, 12]
    )
    sizes = [[len(piece.ids) for piece in sequence] for sequence in sequences]
    assert sizes == [[7], [5, 6], [4, 4, 4], [3, 3, 3, 3], [12]]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 3000)), st.sampled_from([1, 7, 100, 1024]))
def test_each_token_is_packed_once_and_only_last_sequence_may_be_underfilled(
    lengths, capacity
):
    packer = HarmonicPacker(capacity)
    sequences = pack(packer, lengths)
    tokens = sorted(
        (piece.doc_id, token)
        for sequence in sequences
        for piece in sequence
        for token in piece.ids
    )
    assert tokens == [
        (doc_id, token) for doc_id, n in enumerate(lengths) for token in range(n)
    ]
    sizes = [sum(len(piece.ids) for piece in sequence) for sequence in sequences]
    assert all(size <= capacity for size in sizes)
    assert all(
        size >= (capacity - packer.classes) * (1 - packer.slack) for size in sizes[:-1]
    )


def test_pieces_match_document_tokens(spark):
    rows = [
        (doc_id, generate_text(doc_id, 9 * doc_id)) for doc_id in range(60)
    ] + EDGE_CASE_ROWS
    sequences_df = pack_sequences(
        documents(spark, rows), resolve_tokenizer_path(BYTE_BPE_TOKENIZER), end_id=0
    )
    assert "Exchange" not in get_physical_plan(explode_pieces(sequences_df))
    actual = [
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in explode_pieces(sequences_df).collect()
        for position, token in enumerate(unpack_token_ids(piece.ids), piece.start)
    ]
    encoded = [
        (doc_id, plain.encode_text(BYTE_BPE_TOKENIZER, text, 0))
        for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    sequences = sequences_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for _, ids, pieces in sequences:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets
        assert unpack_token_ids(ids)[n_tokens:] == [0] * (1024 - n_tokens)


def test_packing_is_order_independent_and_handles_empty_input(spark):
    def pack_rows(rows):
        return to_multiset(
            pack_sequences(
                documents(spark, rows).coalesce(1),
                resolve_tokenizer_path(BYTE_BPE_TOKENIZER),
                0,
            )
        )

    assert pack_rows(EDGE_CASE_ROWS) == pack_rows(EDGE_CASE_ROWS[::-1])
    assert not pack_rows([])
