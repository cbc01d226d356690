"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve their input columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.decontamination import drop_contaminated
from annals.llm.hyperminhash import SimilarityConfig
from annals.llm.language import fit_language_model, filter_by_language_score
from annals.llm.near_duplicates import drop_near_duplicates
from annals.llm.pii import redact_pii
from annals.llm.queries import packed_pieces, read
from annals.llm.runtime import SHUFFLE_CLEANUP_CONF
from annals.session import overriding
from annals.sources.scratch import ScratchSpace, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on labelled rows and drop texts that clearly match no language.

    Null texts and texts without letters are dropped. Rows without ``lang`` are scored as usual.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster and deduplicate repeated rows."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts and clean duplicates are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position.

    Null text is treated as empty.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with overriding(spark, SHUFFLE_CLEANUP_CONF), ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
