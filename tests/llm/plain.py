"""Brute-force reference implementations used to verify the exact corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from annals.llm.tokens import resolve_tokenizer_path

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_text(name: str, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def without_repeats(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple], bytes]]:
    """Remove duplicate substrings and return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length] for data in encoded for i in range(len(data))
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                mask[i : i + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(data, mask) if not masked))
        )
    return results


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def find_connected_components(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, int]:
    """Map each document to the smallest ID in its component, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def find_top_k(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find email addresses, IP addresses, card numbers and phone numbers with simple regexes."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
