"""PII detection and redaction using only built-in Spark functions.

Regular expressions find candidate spans, validators check them, and context words adjust their
score. Everything runs as a single column expression, with no shuffle and no data leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.llm.runtime import select_texts

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` finds leftmost non-overlapping matches in texts that pass the cheaper ``needs``
    prefilter regex. A match that fails the ``confirm`` validator is dropped, and its contents are
    not rescanned. ``score`` increases near a ``supporting`` word and decreases near a ``doubting``
    one. If ``certain`` is set, spans are reported regardless of score. Any prefix matching ``lead``
    is excluded from the span.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()
    certain: bool = False
    needs: str = "[0-9]"
    lead: str = ""


def passes_luhn(number: Column) -> Column:
    """Validate the Luhn checksum of a payment card number, ignoring non-digit characters."""

    def weight_digit(character: Column, index: Column) -> Column:
        value = (F.ascii(character) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(number)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN (ISO 7064), ignoring spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(_extract_digits(value)).between(min_digits, max_digits)


_CARD_WORDS = ("card", "credit", "debit", "visa", "mastercard", "amex", "payment")
_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "call", "fax")
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# Quantifiers are possessive and matches begin only at the start of a run, which keeps matching time
# linear and stack depth constant on very long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.7,
        supporting=("email", "mail", "contact"),
        certain=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        confirm=lambda span: span.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
        ),
        supporting=("ip", "address", "host", "server"),
        doubting=("version", "release", "section"),
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        score=0.7,
        confirm=lambda span: _has_digit_count(span, 16, 19) & passes_luhn(span),
        supporting=_CARD_WORDS,
        doubting=_SERIAL_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        confirm=lambda span: _has_digit_count(span, 8, 15),
        supporting=_PHONE_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.7,
        confirm=passes_mod_97,
        supporting=("iban", "account", "bank"),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        score=0.4,
        confirm=lambda span: _has_digit_count(span, 13, 15) & passes_luhn(span),
        supporting=_CARD_WORDS,
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        score=0.4,
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.4,
        confirm=lambda span: ~span.rlike("^(?:000|666|9)|-00-|0000$"),
        supporting=("ssn", "social security"),
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "access_key",
        r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b",
        score=0.7,
        supporting=("key", "token", "credentials"),
        needs="AKIA|ghp_",
    ),
    Recognizer(
        "secret",
        r"""[=:] ?["']?[^\s"']{8,}+""",
        score=0.3,
        confirm=lambda span: span.rlike("^=|[0-9]") & ~span.startswith("://"),
        supporting=("password", "passwd", "secret", "token", "api_key", "apikey"),
        needs="[=:]",
        lead=r"""[=:] ?["']?""",
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of PII spans, each with ``kind``, ``start``, ``end`` and ``score``.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code point positions,
    and the end is exclusive. Spans of different kinds may overlap. Null or empty text has no spans.
    """
    span_arrays = []
    for prefilter, group in groupby(
        recognizers, key=lambda recognizer: recognizer.needs
    ):
        spans = F.concat(
            *(_find_spans(text, recognizer, min_score) for recognizer in group)
        )
        span_arrays.append(
            F.when(text.rlike(prefilter), spans).otherwise(F.array().cast(_SPANS_TYPE))
        )
    return F.concat(*span_arrays)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``. Overlapping spans are merged and use the first's kind."""

    def rebuild_text(parts: Column) -> Column:
        characters = parts["characters"]
        ends = parts["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            sliced = F.transform(F.sequence(start, end - 1), lambda i: characters[i])
            return F.when(start < end, F.array_join(sliced, "")).otherwise("")

        def render_segment(span: Column, index: Column) -> Column:
            # Starts and ends are sorted separately, so unredacted text runs from one end to the next start.
            previous_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            segment = F.concat(slice_text(previous_end, span["start"]), placeholder)
            return F.when(span["start"] >= previous_end, segment)

        head = F.array_join(F.transform(parts["starts"], render_segment), "")
        return F.concat(head, slice_text(F.array_max(ends), F.size(characters)))

    def replace_spans(detected: Column) -> Column:
        starts = F.transform(
            detected, lambda span: _named_struct(start=span["start"], kind=span["kind"])
        )
        parts = _named_struct(
            characters=F.split(text, ""),
            starts=F.sort_array(starts),
            ends=F.sort_array(detected["end"]),
        )
        return F.when(
            F.size(detected) > 0, _evaluate_once(parts, rebuild_text)
        ).otherwise(text)

    return _evaluate_once(spans, replace_spans)


def find_pii(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``pii_spans`` for each row, including duplicates."""
    spans = pii_spans(F.col("text"), min_score=min_score)
    return select_texts(documents).select("doc_id", spans.alias("spans"))


def redact_pii(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Redact PII in ``text``, preserving all rows and columns. Null text stays null."""
    text = F.col("text").cast("string")
    return documents.withColumn(
        "text", redact(text, pii_spans(text, min_score=min_score))
    )


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Return the scored spans for one recognizer.

    Spark does not expose match offsets, so they are computed from cumulative match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column, edges: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = matches[index]
            prefix_length = F.length(F.regexp_extract(match, f"^{recognizer.lead}", 0))
            span = _named_struct(
                kind=F.lit(recognizer.kind),
                start=end - F.length(match) + prefix_length,
                end=end,
                score=_evaluate_once(
                    _extract_context(edges, index),
                    lambda context: _score_match(recognizer, context),
                ),
            )
            return (
                F.when(recognizer.confirm(match), span) if recognizer.confirm else span
            )

        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        threshold = 0.0 if recognizer.certain else min_score
        return F.filter(
            F.transform(_prefix_sums(lengths), build_span),
            lambda span: span["score"] >= threshold,
        )

    def locate_matches(matches: Column) -> Column:
        def locate_from_gaps(gaps: Column) -> Column:
            return _evaluate_once(
                _gap_edges(matches, gaps),
                lambda edges: build_spans(matches, gaps, edges),
            )

        spans = _evaluate_once(F.split(text, recognizer.pattern), locate_from_gaps)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches
    )


def _gap_edges(matches: Column, gaps: Column) -> Column:
    """Return the ``tail`` and ``head`` of each gap, truncated to ``CONTEXT_CHARS`` characters.

    The tail can extend into the preceding match, and the head into the following one.
    """
    context_size = F.lit(CONTEXT_CHARS)

    def build_edge(gap: Column, index: Column) -> Column:
        return _named_struct(
            tail=F.right(F.concat_ws("", F.get(matches, index - 1), gap), context_size),
            head=F.left(F.concat_ws("", gap, F.get(matches, index)), context_size),
        )

    return F.transform(gaps, build_edge)


def _extract_context(edges: Column, index: Column) -> Column:
    """Return the ``CONTEXT_CHARS`` characters on each side of a match, including other matches.

    Taking a substring would rescan the text from the start for each match. Matches are never
    empty, so ``CONTEXT_CHARS`` edges per side are always enough.
    """
    context_size = F.lit(CONTEXT_CHARS)
    before_indices = F.sequence(F.greatest(index - context_size + 1, F.lit(0)), index)
    after_indices = F.sequence(
        index + 1, F.least(index + context_size, F.size(edges) - 1)
    )
    before = F.array_join(F.transform(before_indices, lambda i: edges[i]["tail"]), "")
    after = F.array_join(F.transform(after_indices, lambda i: edges[i]["head"]), "")
    return F.concat_ws(" ", F.right(before, context_size), F.left(after, context_size))


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = F.lit(recognizer.score)
    for keywords, sign in ((recognizer.supporting, 1), (recognizer.doubting, -1)):
        if keywords:
            has_keyword = context.rlike(
                rf"(?i)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})"
            )
            score += F.when(has_keyword, sign * CONTEXT_WEIGHT).otherwise(0.0)
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 2)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array by doubling, in O(n log n) rather than O(n^2)."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        zero = F.lit(0)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), zero)
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it inside lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
