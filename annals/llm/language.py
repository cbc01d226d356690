"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.arrays import sizes_to_offsets, chunk_texts
from annals.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    distribute_package,
    select_texts,
)

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DOCUMENT_COUNT_BUCKET = -1
_CACHE_FRIENDLY_BYTES = 1 << 18
_STANDARD_ERRORS = 3


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the n-grams of 1 to ``order`` characters into ``2 ** bits`` buckets.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """

    order: int = 4
    bits: int = 16

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def hash(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return sparse rows: text offsets and, per n-gram order, the bucket at each position.

        N-grams that extend past the end of their text map to the sentinel bucket ``buckets``. A
        text with no letters has a single position.
        """
        values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded = [f" {value.decode(errors='replace')} " for value in values]
        starts = sizes_to_offsets(np.array([len(text) for text in padded]))[:-1]
        code_points = _case_folding_table().take(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        )
        keep_mask = code_points != _SPACE_CODE_POINT
        keep_mask[1:] |= code_points[:-1] != _SPACE_CODE_POINT
        keep_mask[starts] = True
        code_points = code_points[keep_mask]
        offsets = sizes_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
        state = np.ones(len(code_points), np.uint32)
        buckets_by_order = []
        for shift in range(self.order):
            state = (
                (state ^ (state >> 15)) + np.roll(code_points, -shift)
            ) * _HASH_MULTIPLIER
            buckets = (state >> (32 - self.bits)).astype(np.intp)
            buckets[np.maximum(offsets[1:, None] - np.arange(1, shift + 1), 0)] = (
                self.buckets
            )
            buckets_by_order.append(buckets)
        return offsets, buckets_by_order


@dataclass(frozen=True)
class LikelihoodThresholds:
    """Per-language thresholds on a text's mean n-gram log likelihood.

    ``bounds`` holds the midpoints between the log likelihood of in-language and random n-grams.
    ``spreads`` holds the in-language standard deviations, which widen the margin for short texts.
    ``floors`` holds the log likelihoods assigned to buckets that are ``unseen`` in all languages.
    """

    unseen: np.ndarray
    floors: np.ndarray
    bounds: np.ndarray
    spreads: np.ndarray

    def holds(
        self, offsets: np.ndarray, buckets_by_order: list[np.ndarray], sums: np.ndarray
    ) -> np.ndarray:
        """Check whether each text meets any language's threshold, given ``sums`` over seen buckets."""

        def count_per_text(masks: Iterator[np.ndarray]) -> np.ndarray:
            return sum(
                np.add.reduceat(mask, offsets[:-1], dtype=np.int64) for mask in masks
            )

        ngram_counts = count_per_text(
            buckets < len(self.unseen) - 1 for buckets in buckets_by_order
        )
        unseen_counts = count_per_text(
            self.unseen.take(buckets) for buckets in buckets_by_order
        )
        means = (sums + unseen_counts[:, None] * self.floors) / ngram_counts[:, None]
        margin = _STANDARD_ERRORS * self.spreads / np.sqrt(np.diff(offsets))[:, None]
        return (means + margin >= self.bounds).any(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes log priors, and log likelihoods by bucket (rows) and language (columns)."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    plausibility: LikelihoodThresholds

    def predict(self, texts: pa.Array, reject_foreign: bool = False) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability.

        The posterior is normalized over the trained languages only. With ``reject_foreign``,
        a text that fails every language's likelihood threshold is left undetermined.
        """
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for chunk in (
            chunk_texts(texts, _CACHE_FRIENDLY_BYTES) if self.languages else ()
        ):
            offsets, buckets_by_order = self.hasher.hash(texts[chunk])
            sums = sum(self._row_sums(offsets, buckets) for buckets in buckets_by_order)
            # Average over the n-gram orders so that each character is counted only once.
            log_joint = sums / len(buckets_by_order) + self.log_priors
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            is_determined = np.diff(offsets) > 1
            if reject_foreign:
                is_determined &= self.plausibility.holds(
                    offsets, buckets_by_order, sums
                )
            predictions[chunk][is_determined] = log_joint.argmax(axis=1)[is_determined]
            scores[chunk][is_determined] = 1 / odds.sum(axis=1)[is_determined]
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _row_sums(self, offsets: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Multiply the sparse count matrix by the log likelihoods, in chunks to bound memory."""
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        chunk_size = max(1, (1 << 20) // len(self.languages))
        for start in range(0, len(buckets), chunk_size):
            terms = self.log_likelihoods.take(
                buckets[start : start + chunk_size], axis=0
            )
            first_row, last_row = (
                np.searchsorted(offsets, [start, start + len(terms) - 1], "right") - 1
            )
            chunk_offsets = np.maximum(offsets[first_row : last_row + 1] - start, 0)
            sums[first_row : last_row + 1] += np.add.reduceat(terms, chunk_offsets)
        return sums


def fit_language_model(
    training_data: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.5,
) -> LanguageModel:
    """Fit a model on the full ``text`` of each row, skipping rows with a null ``lang`` or ``text``.

    Counts are pre-aggregated per task, so the data shuffled and collected is bounded by languages
    times buckets, regardless of skew. Raises ValueError if the model exceeds ``MAX_MODEL_CELLS``.
    """
    examples = training_data.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    num_languages = training_data.select("lang").dropna().distinct().count()
    if num_languages * hasher.buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"{num_languages} languages need fewer than {hasher.bits} hash bits"
        )
    schema = "lang string, bucket int, n bigint"
    partial_counts = map_batches(examples, partial(_count_ngrams, hasher), schema)
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts = np.zeros((hasher.buckets + 1, len(languages)))
    counts[totals["bucket"].to_numpy(), language_indices] = totals["n"].to_numpy()
    doc_counts = counts[_DOCUMENT_COUNT_BUCKET]
    ngram_counts = counts[:_DOCUMENT_COUNT_BUCKET]
    # Skip buckets unseen in all languages; smoothing would favor the language with the least text.
    seen_buckets = np.flatnonzero(ngram_counts.any(axis=1))
    smoothed = ngram_counts[seen_buckets] + smoothing
    log_likelihoods = np.zeros_like(counts)
    log_likelihoods[seen_buckets] = np.log(smoothed / smoothed.sum(axis=0))
    log_priors = np.log(doc_counts / doc_counts.sum())
    thresholds = _fit_likelihood_thresholds(ngram_counts, smoothing)
    return LanguageModel(
        hasher, tuple(languages), log_priors, log_likelihoods, thresholds
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) per row, based only on its full text.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model had
    no training rows. Ties go to the language that sorts first. No shuffle is required.
    """
    prediction = _predict_language(documents.sparkSession, model).alias("guess")
    return (
        select_texts(documents).select("doc_id", prediction).select("doc_id", "guess.*")
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score above ``min_score``.

    Texts that fail every language's likelihood threshold are dropped regardless of score. If the
    model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(documents.sparkSession, model, reject_foreign=True)
    return documents.filter(prediction["score"] > min_score)


def _fit_likelihood_thresholds(
    ngram_counts: np.ndarray, smoothing: float
) -> LikelihoodThresholds:
    """Fit likelihood thresholds from the training n-gram counts by bucket and language."""
    is_seen = ngram_counts.any(axis=1)
    totals = np.maximum(ngram_counts.sum(axis=0), 1)
    log_totals = np.log(totals + smoothing * is_seen.sum())
    # Leave-one-out estimate: exclude each n-gram from its own count to approximate held-out text.
    loo_log_probs = np.log(np.maximum(ngram_counts - 1, 0) + smoothing) - log_totals
    language_means = (ngram_counts * loo_log_probs).sum(axis=0) / totals
    std_devs = np.sqrt(
        (ngram_counts * np.square(loo_log_probs - language_means)).sum(axis=0) / totals
    )
    random_means = np.log(ngram_counts + smoothing).mean(axis=0) - log_totals
    unseen_log_probs = np.log(smoothing) - log_totals
    return LikelihoodThresholds(
        np.append(~is_seen, False),
        unseen_log_probs,
        (language_means + random_means) / 2,
        std_devs,
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, reject_foreign: bool = False
) -> Column:
    distribute_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts, reject_foreign)

    return F.arrow_udf(predict, "lang_pred string, score double")(
        F.col("text").cast("string")
    )


def _count_ngrams(hasher: NgramHasher, batches: Batches) -> Iterator[Columns]:
    ngram_counts = defaultdict(lambda: np.zeros(hasher.buckets + 1, np.int64))
    doc_counts: Counter[str] = Counter()
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            doc_counts[language] += len(texts)
            for chunk in chunk_texts(texts, _CACHE_FRIENDLY_BYTES):
                for buckets in hasher.hash(texts[chunk])[1]:
                    ngram_counts[language] += np.bincount(
                        buckets, minlength=hasher.buckets + 1
                    )
    for language, counts in ngram_counts.items():
        seen_buckets = np.flatnonzero(counts[: hasher.buckets])
        yield {
            "lang": pa.repeat(language, len(seen_buckets) + 1),
            "bucket": np.append(seen_buckets, _DOCUMENT_COUNT_BUCKET),
            "n": np.append(counts[seen_buckets], doc_counts[language]),
        }


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and non-letters to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if char.isalpha() else _SPACE_CODE_POINT
        for char in characters
    )
    return np.fromiter(folded, np.uint32)
