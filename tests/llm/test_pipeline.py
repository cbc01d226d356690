import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from annals.llm.queries import SCHEMAS
from annals.sources.scratch import materialize
from tests.helpers import create_arrow_table, to_multiset, create_df
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    unpack_token_ids,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(77, 30)
# The email address is fictitious.
TEXTS = [
    (1, generate_text(1, 200)),
    (2, generate_text(1, 200) + " nearly"),
    (3, f"{generate_text(3, 50)} {BENCHMARK_ITEM}"),
    (4, f"{generate_text(4, 50)} someone@mail.example"),
    (5, "?!"),
]


def make_document_rows(texts):
    return [
        (doc_id, text, "xx" if doc_id == 1 else None, None, None)
        for doc_id, text in texts
    ]


@pytest.fixture
def folder(spark, tmp_path):
    pq.write_table(
        create_arrow_table([(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs_df = with_conflicting_columns(
        create_df(
            spark, make_document_rows(TEXTS + EDGE_CASE_ROWS), SCHEMAS["documents"]
        )
    )
    dropped_ids_by_stage = [[5, 901, 902, 903, 904], [2, 905], [3], []]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert to_multiset(input_df.select("doc_id")) == to_multiset(
            docs_df.select("doc_id")
        ) + to_multiset(zip(dropped_ids))
    assert docs_df.filter("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_pipeline_packs_cleaned_documents(spark, folder, texts):
    table = create_arrow_table(make_document_rows(texts), SCHEMAS["documents"])
    pq.write_table(table, f"{folder}/documents.parquet")
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(unpack_token_ids(piece.ids))
    expected_texts = (
        {1: generate_text(1, 200), 4: f"{generate_text(4, 50)} <EMAIL>"}
        if texts
        else {}
    )
    assert tokens_by_doc == {
        doc_id: plain.encode_text("byte_bpe_50k.json", text, 0)
        for doc_id, text in expected_texts.items()
    }
