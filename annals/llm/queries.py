"""Corpus queries that run the operators with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.decontamination import flag_contaminated
from annals.llm.extraction import extract_main_text
from annals.llm.hyperminhash import SimilarityConfig
from annals.llm.language import fit_language_model, identify_languages
from annals.llm.near_duplicates import group_near_duplicates
from annals.llm.packing import pack_sequences, explode_pieces
from annals.llm.pii import RECOGNIZERS, find_pii
from annals.llm.quality import fit_quality_model, grade_documents
from annals.llm.records import read_records, write_records
from annals.llm.repeats import remove_repeats
from annals.llm.search import quantize, top_k_inner_products
from annals.llm.tokens import resolve_tokenizer_path
from annals.sources.scratch import create_shared_directory

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
TOXIC, JUNK, CLEAN = range(3)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, which is expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% holdout split. Documents with a null id are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read back a summary of each record."""
    output_dir = create_shared_directory(spark, "records").path
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    write_records(
        read(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=1
    )
    records = read_records(spark, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document as toxic (0), junk (1) or clean (2), keeping those likely to be clean."""
    documents = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    grade = (
        F.when(labels.toxic == 1, TOXIC)
        .when(labels.quality == 0, JUNK)
        .when((labels.quality == 1) & (labels.toxic == 0), CLEAN)
    )
    train_labels = labels.filter(~held_out()).select("doc_id", grade.alias("grade"))
    model = fit_quality_model(documents, train_labels, n_grades=CLEAN + 1)
    return grade_documents(documents, model, min_grade=CLEAN)


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the position of each piece."""
    return packed_pieces(read(spark, data_dir, "documents")).drop("ids")


def packed_pieces(documents: DataFrame) -> DataFrame:
    sequences = pack_sequences(
        documents, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def template_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and return per-document statistics."""
    return remove_repeats(read(spark, data_dir, "documents"), min_length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 85% Jaccard similarity on 3-word shingles."""
    documents = read(spark, data_dir, "documents")
    return group_near_duplicates(documents, SimilarityConfig(words=3, percent=85)).drop(
        "key"
    )


def page_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every hundredth embedding."""
    vector = quantize(F.col("embedding"), scale=1024).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence kinds."""
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    detections = find_pii(read(spark, data_dir, "documents")).withColumnRenamed(
        "spans", "found"
    )
    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )
