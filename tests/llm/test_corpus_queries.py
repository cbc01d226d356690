"""Compare the corpus queries with SQL or brute-force references on generated tables."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from annals.llm import queries, queries_sql
from tests.helpers import to_multiset
from tests.llm import plain


def read_sorted_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return sorted(tuple(row.values()) for row in table.to_pylist())


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(small_tables):
    return dict(read_sorted_rows(small_tables, "documents", "doc_id", "text"))


@pytest.mark.parametrize("name", ["exact_top_k", "near_duplicates"])
def test_query_matches_reference_sql(spark, small_tables, name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{small_tables}/{table}.parquet'")
    result_df = getattr(queries, name)(spark, small_tables)
    expected = conn.sql(getattr(queries_sql, name.upper()))
    assert (result_df.columns, to_multiset(result_df)) == (
        expected.columns,
        to_multiset(expected.fetchall()),
    )


def test_token_records(spark, small_tables, texts):
    expected, start = [], 0
    for doc_id, text in texts.items():
        token_ids = plain.encode_text("word_bpe_49k.json", text, 1)
        expected.append((doc_id, start, len(token_ids), crc32(token_ids)))
        start += len(token_ids)
    assert to_multiset(queries.token_records(spark, small_tables)) == to_multiset(
        expected
    )


def test_harmonic_packing(spark, small_tables, texts):
    token_ids = {
        doc_id: plain.encode_text("byte_bpe_50k.json", text, 0)
        for doc_id, text in texts.items()
    }
    pieces = queries.harmonic_packing(spark, small_tables).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (checksum, doc_tokens) == (
            crc32(token_ids[doc_id][start:][:length]),
            len(token_ids[doc_id]),
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})


def test_template_decontamination(spark, small_tables, texts):
    items = [item for (item,) in read_sorted_rows(small_tables, "benchmark", "text")]
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = queries.template_decontamination(spark, small_tables).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(result_df) == to_multiset(expected.items()) and any(
        expected.values()
    )


def test_suffix_dedup(spark, small_tables, texts):
    results = plain.without_repeats(list(texts.values()), 200)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for (doc_id, text), (spans, deduped) in zip(texts.items(), results)
    ]
    assert to_multiset(queries.suffix_dedup(spark, small_tables)) == to_multiset(
        expected
    )


def test_page_differencing(spark, small_tables):
    expected = []
    for page_id, url, page in read_sorted_rows(
        small_tables, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(queries.page_differencing(spark, small_tables)) == to_multiset(
        expected
    )


def test_personal_data(spark, small_tables, texts):
    rows = queries.personal_data(spark, small_tables).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = plain.find_pii_spans(texts[doc_id])
        serialized, pii_types = ",".join(
            "%s:%d:%d" % span for span in expected_spans
        ), [s[0] for s in expected_spans]
        assert counts == [
            pii_types.count(pii_type) for pii_type in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(serialized.encode()) and spans.startswith(serialized)
