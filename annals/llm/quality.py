"""Document quality grading using ordinal regression on hashed features of the full text."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    mix64,
    split_batches_by_bytes,
    sorted_unique,
    split_words,
)
from annals.llm.ordinal import OrdinalModel, fit_ordinal
from annals.llm.runtime import Batches, Columns, map_batches, select_texts

MAX_TRAINING_ROWS = 16_000

_HALF_WIDTH_BITS = np.uint64(32)
_LEVELS = 8
_STEM_CHARS = 5


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_rows: int = MAX_TRAINING_ROWS,
) -> OrdinalModel:
    """Fit a model to the rated ``grade`` (zero-based, higher is better) of each ``doc_id``.

    Training uses at most ``max_rows`` rated documents, sampled by a hash of their id, which bounds
    the data broadcast and collected. Null and out-of-range ratings are ignored, and a document
    with multiple ratings takes its lowest grade.
    """
    if n_grades < 2:
        raise ValueError("ordinal regression needs at least two grades")
    sample = (
        ratings.select(F.col("doc_id").cast("bigint"), F.col("grade").cast("int"))
        .filter(F.col("grade").between(0, n_grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    rated = select_texts(documents).join(F.broadcast(sample), "doc_id")
    examples = map_batches(
        rated, _build_training_examples, "doc_id bigint, grade int, features array<int>"
    )
    table = examples.orderBy(F.xxhash64("doc_id", "features")).limit(max_rows).toArrow()
    features = table["features"].combine_chunks()
    rows = np.repeat(np.arange(len(table), dtype=np.int32), features.value_lengths())
    return fit_ordinal(
        rows, features.flatten().to_numpy(), table["grade"].to_numpy(), n_grades
    )


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep`` for each row.

    The tail probability is ``P(grade >= min_grade)``, and ``keep`` is true if it is at least
    ``min_probability``. A text that is null or has no words gets grade 0 and is not kept. Identical
    texts get identical results, and no shuffle is required.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")
    schema = "doc_id bigint, expected_grade double, tail_probability double"
    graded = map_batches(
        select_texts(documents), partial(_grade_batches, model, min_grade), schema
    )
    return graded.withColumn("keep", F.col("tail_probability") >= min_probability)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, 32-bit feature hash) pairs, sorted by text index.

    Each word, lowercased and stripped of surrounding punctuation, is a feature, as is its stem.
    Several ratios are also thermometer-encoded in steps of 1/8: uppercase words, words with
    punctuation, standalone symbols, and repeated words and bigrams.
    """
    text_idx, vocab_idx, vocabulary = split_words(texts)
    stripped = pc.ascii_trim(vocabulary, string.punctuation)
    stripped_lengths = pc.binary_length(stripped).to_numpy()
    punct_counts = pc.binary_length(vocabulary).to_numpy() - stripped_lengths
    lowercased = pc.utf8_lower(stripped)
    word_hashes = hash_strings(lowercased)[vocab_idx]
    stem_hashes = hash_strings(pc.utf8_slice_codeunits(lowercased, 0, _STEM_CHARS))[
        vocab_idx
    ]
    has_previous = np.diff(text_idx, prepend=-1) == 0
    previous_hashes = np.where(has_previous, np.roll(word_hashes, 1), np.uint64(0))
    word_counts = np.bincount(text_idx, minlength=len(texts))

    def pack_unique_pairs(hashes: np.ndarray) -> np.ndarray:
        return sorted_unique(
            text_idx.astype(np.uint64) << _HALF_WIDTH_BITS | hashes >> _HALF_WIDTH_BITS
        )

    def count_repeats(pairs: np.ndarray) -> np.ndarray:
        return word_counts - np.bincount(
            (pairs >> _HALF_WIDTH_BITS).astype(np.intp), minlength=len(texts)
        )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[mask], minlength=len(texts))

    pair_arrays = [pack_unique_pairs(word_hashes), pack_unique_pairs(stem_hashes)]
    metrics = (
        word_counts,
        count_per_text(
            pc.utf8_is_upper(stripped).to_numpy(zero_copy_only=False)[vocab_idx]
        ),
        count_per_text((punct_counts > 0)[vocab_idx]),
        count_per_text((punct_counts > 1)[vocab_idx]),
        count_per_text((stripped_lengths == 0)[vocab_idx]),
        count_per_text(word_hashes == previous_hashes),
        count_repeats(pair_arrays[0]),
        count_repeats(
            pack_unique_pairs(mix64(previous_hashes * GOLDEN_RATIO_64 + word_hashes))
        ),
    )
    for metric_idx, counts in enumerate(metrics):
        quantized_ratios = _LEVELS * counts // np.maximum(word_counts, 1)
        rows, levels = np.nonzero(quantized_ratios[:, None] > np.arange(_LEVELS))
        feature_hashes = mix64((metric_idx * _LEVELS + levels + 1).astype(np.uint64))
        pair_arrays.append(
            rows.astype(np.uint64) << _HALF_WIDTH_BITS
            | feature_hashes >> _HALF_WIDTH_BITS
        )
    pairs = sorted_unique(np.concatenate(pair_arrays))
    return (pairs >> _HALF_WIDTH_BITS).astype(np.intp), pairs.astype(np.int32)


def _build_training_examples(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        rows, features = extract_text_features(batch["text"])
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        feature_lists = pa.ListArray.from_arrays(offsets, features)
        yield {
            "doc_id": batch["doc_id"],
            "grade": batch["grade"],
            "features": feature_lists,
        }


def _grade_batches(
    model: OrdinalModel, min_grade: int, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        rows, features = extract_text_features(batch["text"])
        tail_probs = model.tails(rows, features, len(batch))
        tail_probs[np.bincount(rows, minlength=len(batch)) == 0] = 0
        yield {
            "doc_id": batch["doc_id"],
            "expected_grade": tail_probs.sum(axis=1),
            "tail_probability": tail_probs[:, min_grade - 1],
        }
