import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from annals.llm import records
from annals.llm.tokens import Encoder, resolve_tokenizer_path
from tests.helpers import to_multiset
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, documents, unpack_token_ids, generate_text

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "a",
    "É",
    "é",
    "́",
]
EDGE_CASE_STRINGS += [
    "'s",
    "'",
    "1",
    "!",
    ".",
    "-",
    "Z",
    "Σ",
    "\U0001f600",
    "\0",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("annals.llm.tokens.MAX_REMEMBERED_BYTES", 2_000)
    encoder = Encoder(plain.tokenizer(name).to_str())

    @settings(max_examples=300)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join)
            | st.text()
        )
    )
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            [*doc_tokens.tolist(), 0]
            for doc_tokens in np.split(token_ids, offsets)[1:-1]
        ]
        assert actual == [plain.encode_text(name, text, 0) for text in texts]

    assert_matches_reference()


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    vocabulary = {"a": 0, " ": 1, "a ": 2}
    encoder = Encoder(Tokenizer(models.BPE(vocabulary, [("a", " ")])).to_str())
    assert encoder.encode(pa.array(["aa a"]))[0].tolist() == [0, 2, 0]


@pytest.fixture
def dataset(spark, tmp_path, as_on_a_cluster):
    rows = [(i * 7 % 40, generate_text(i, i)) for i in range(40)] + EDGE_CASE_ROWS
    records.write_records(
        documents(spark, rows), str(tmp_path), resolve_tokenizer_path(WORDS), end_id=1
    )
    return rows


def test_records_round_trip_in_doc_id_order(spark, tmp_path, dataset):
    actual = records.read_records(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, plain.encode_text(WORDS, text, 1)) for doc_id, text in dataset]
    assert to_multiset(
        (row.doc_id, unpack_token_ids(row.ids)) for row in actual
    ) == to_multiset(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in dataset if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_ids, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert len(list(tmp_path.glob("*.records"))) > 1


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path, as_on_a_cluster):
    duplicates_df = spark.range(400, numPartitions=4).selectExpr(
        "7 AS doc_id", "'the same' AS text"
    )
    records.write_records(
        duplicates_df, str(tmp_path), resolve_tokenizer_path(WORDS), end_id=1
    )
    offsets_df = records.read_records(spark, str(tmp_path)).select("start")
    assert to_multiset(offsets_df) == to_multiset(zip(range(0, 1_200, 3)))
    assert len(list(tmp_path.glob("*.records"))) == 4


def test_shuffled_read_preserves_records_and_is_deterministic_per_seed(
    spark, tmp_path, dataset
):
    shuffled_dfs = (
        records.read_shuffled(spark, str(tmp_path), seed) for seed in (1, 1, 2)
    )
    rows, same_seed_rows, other_seed_rows = (df.collect() for df in shuffled_dfs)
    assert rows == same_seed_rows != other_seed_rows
    assert to_multiset(rows) == to_multiset(records.read_records(spark, str(tmp_path)))


def test_ignores_orphan_shards_and_detects_corruption(spark, tmp_path, dataset):
    shard = next(tmp_path.glob("*.records"))
    (tmp_path / "shard-000000-lost.records").write_bytes(shard.read_bytes()[:20])
    assert records.read_records(spark, str(tmp_path)).count() == len(dataset)
    # Flip one payload bit to simulate corruption.
    corrupted = bytearray(shard.read_bytes())
    corrupted[15] ^= 1
    shard.write_bytes(corrupted)
    with pytest.raises(Exception, match="CorruptRecord"):
        records.read_records(spark, str(tmp_path)).collect()


def test_frame_contains_length_and_payload_with_masked_checksums():
    frame = records.encode_frame(b"abc")
    length, _, payload, masked_crc = struct.unpack("<QI3sI", frame)
    rotated_crc = (masked_crc - 0xA282EAD8) % 2**32
    assert (length, payload) == (3, b"abc")
    assert (rotated_crc >> 17 | rotated_crc << 15) % 2**32 == zlib.crc32(b"abc")
    for size in range(len(frame)):
        with pytest.raises(records.CorruptRecord):
            records.read_frame(pa.BufferReader(frame[:size]))


def test_handles_large_token_ids_and_empty_tables(spark, tmp_path):
    for name, rows in {"wide": [(1, None)], "empty": []}.items():
        output_dir = str(tmp_path / name)
        records.write_records(
            documents(spark, rows), output_dir, resolve_tokenizer_path(WORDS), 70_000
        )
        actual = records.read_records(spark, output_dir).collect()
        assert [unpack_token_ids(row.ids) for row in actual] == [[70_000]] * len(rows)
