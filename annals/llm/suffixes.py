"""Executor-side functions for building and querying sparse suffix arrays over text blocks.

A *window* is any substring of the minimum match length within one document. Each window selects
one position as its *anchor* (a minimizer), based only on its own bytes. Equal windows therefore
have the same anchor offset, so only suffixes that start at anchors need to be indexed: about one
in 85 for 200-byte windows. The *context* of an anchor is the span of text covered by its
windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from annals.llm.arrays import (
    GOLDEN_RATIO_64,
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    split_batches_by_bytes,
    rebatch_by_key,
)
from annals.llm.runtime import Batches, Columns

# Suffixes are sorted by a prefix of this length. Longer matches are verified by comparing contexts.
PREFIX_BYTES = 32

BLOCK_SCHEMA = "doc_ids array<bigint>, offsets array<bigint>, packed binary"
SUFFIX_SCHEMA = "prefix binary, block bigint, position int, copies int"
CONTEXT_SCHEMA = (
    "route bigint, context binary, lead int, block bigint, starts array<int>"
)
SPAN_SCHEMA = "block bigint, start int, end int"
DEDUP_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, kept binary"
)

_WINDOW_BATCH_SIZE = 1 << 16


class Anchors(NamedTuple):
    """Anchor positions, with the start offsets of each anchor's first and last window."""

    positions: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Anchors:
    """Find each window's anchor: the leftmost position whose 8-byte n-gram has the lowest hash,
    among positions at least ``PREFIX_BYTES`` bytes from the end of the window."""
    n_candidates = length - PREFIX_BYTES + 1
    crosses_boundary = np.zeros(max(len(data) - length + 1, 0), bool)
    for end in offsets[1:].tolist():
        crosses_boundary[max(end - length + 1, 0) : end] = True
    position_mask = np.uint64(
        (1 << (_WINDOW_BATCH_SIZE + n_candidates).bit_length()) - 1
    )
    anchor_batches = [np.empty((3, 0), np.int64)]
    for start in range(0, len(crosses_boundary), _WINDOW_BATCH_SIZE):
        is_excluded = crosses_boundary[start : start + _WINDOW_BATCH_SIZE]
        ngrams = np.ndarray(
            len(is_excluded) + n_candidates - 1, "<u8", data, start, (1,)
        )
        min_hashes = ngrams * GOLDEN_RATIO_64 & ~position_mask | np.arange(
            len(ngrams), dtype=np.uint64
        )
        width = 1
        while step := min(width, n_candidates - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        positions = (min_hashes & position_mask).view(np.int64)
        positions[is_excluded] = -1
        run_starts = np.flatnonzero(np.diff(positions, prepend=-2))
        runs = np.stack(
            (
                positions[run_starts],
                run_starts,
                np.append(run_starts[1:], len(positions)) - 1,
            )
        )
        anchor_batches.append(runs[:, runs[0] >= 0] + start)
    return Anchors(*np.concatenate(anchor_batches, axis=1))


def pack_blocks(block_bytes: int, batches: Batches) -> Iterator[Columns]:
    """Concatenate whole documents into compressed blocks."""
    for batch in split_batches_by_bytes(batches, limit=block_bytes):
        data, offsets = to_byte_buffer(batch["text"])
        compressed = zstandard.compress(data.tobytes())
        yield {
            "doc_ids": [batch["doc_id"].to_pylist()],
            "offsets": [offsets],
            "packed": [compressed],
        }


def sort_suffixes(length: int, batches: Batches) -> Iterator[Columns]:
    """Build each block's suffix array, with one entry per distinct ``PREFIX_BYTES``-byte prefix."""
    for row, data, offsets in _decompress_blocks(batches):
        positions = find_anchors(data, offsets, length).positions
        prefixes, first_indices, counts = np.unique(
            _extract_prefixes(data, positions), return_index=True, return_counts=True
        )
        yield {
            "prefix": from_byte_buffer(
                prefixes.view(np.uint8), np.arange(len(prefixes) + 1) * PREFIX_BYTES
            ),
            "block": pa.repeat(row["block"], len(prefixes)),
            "position": positions[first_indices],
            "copies": counts,
        }


def cut_contexts(length: int, batches: Batches) -> Iterator[Columns]:
    """Extract each block's distinct contexts for anchors whose prefix matches one at ``positions``."""
    for row, data, offsets in _decompress_blocks(batches):
        anchors = find_anchors(data, offsets, length)
        target_prefixes = _extract_prefixes(data, row["positions"].values.to_numpy())
        is_match = np.isin(_extract_prefixes(data, anchors.positions), target_prefixes)
        text, starts = data.tobytes(), defaultdict(list)
        for position, first, last in np.stack(anchors, axis=1)[is_match].tolist():
            starts[text[first : last + length], position - first].append(first)
        yield {
            "route": [
                xxh3_64_intdigest(context[lead : lead + PREFIX_BYTES]) >> 1
                for context, lead in starts
            ],
            "context": [context for context, _ in starts],
            "lead": [lead for _, lead in starts],
            "block": pa.repeat(row["block"], len(starts)),
            "starts": list(starts.values()),
        }


def compare_contexts(length: int, batches: Batches) -> Iterator[Columns]:
    """Find the spans covered by duplicate windows. Input contexts must be sorted by ``route``.

    Windows can only be equal if they have the same anchor offset, so they are compared byte for
    byte, one offset at a time. All windows of a context overlap, so its duplicate windows merge
    into a single span.
    """
    for batch in rebatch_by_key(batches, "route"):
        data, offsets = to_byte_buffer(batch["context"])
        leads = batch["lead"].to_numpy()
        last_shifts = np.diff(offsets) - length
        counts = pc.list_value_length(batch["starts"]).to_numpy()
        min_shifts = np.full(len(batch), length)
        max_shifts = np.full(len(batch), -1)
        for anchor_offset in range(leads.max() + 1):
            rows = np.flatnonzero(
                (leads >= anchor_offset) & (leads - anchor_offset <= last_shifts)
            )
            windows = sliding_window_view(data, length)[
                offsets[rows] + leads[rows] - anchor_offset
            ]
            values = from_byte_buffer(
                windows.ravel(), np.arange(len(rows) + 1) * length
            )
            codes = values.dictionary_encode().indices.to_numpy()
            rows = rows[np.bincount(codes, counts[rows])[codes] > 1]
            min_shifts[rows] = leads[rows] - anchor_offset
            max_shifts[rows] = np.maximum(max_shifts[rows], min_shifts[rows])
        parent_indices = np.repeat(np.arange(len(batch)), counts)
        has_duplicate = max_shifts[parent_indices] >= 0
        parent_indices = parent_indices[has_duplicate]
        starts = batch["starts"].flatten().to_numpy()[has_duplicate]
        yield {
            "block": batch["block"].take(parent_indices),
            "start": starts + min_shifts[parent_indices],
            "end": starts + max_shifts[parent_indices] + length,
        }


def remove_spans(batches: Batches) -> Iterator[Columns]:
    """Split each block back into documents, removing the bytes covered by its ``spans``."""
    for row, data, offsets in _decompress_blocks(batches):
        starts, ends = (
            np.sort(bounds.to_numpy()) for bounds in row["spans"].values.flatten()
        )
        # Starts and ends are sorted independently, so a start past the previous end begins a new run.
        is_run_start = (starts > np.append(-1, ends[:-1])) | np.isin(starts, offsets)
        starts = starts[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]
        keep_mask = np.ones(len(data), bool)
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            keep_mask[start:end] = False
        run_offsets = np.searchsorted(starts, offsets)
        removed_before = sizes_to_offsets(ends - starts)[run_offsets]
        doc_starts = np.repeat(offsets[:-1], np.diff(run_offsets))
        runs = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield {
            "doc_id": row["doc_ids"].values,
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(removed_before),
            "removed": pa.ListArray.from_arrays(run_offsets, runs),
            "kept": from_byte_buffer(data[keep_mask], offsets - removed_before),
        }


def _decompress_blocks(
    batches: Batches,
) -> Iterator[tuple[pa.StructScalar, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_struct_array():
            data = np.frombuffer(zstandard.decompress(row["packed"].as_py()), np.uint8)
            yield row, data, row["offsets"].values.to_numpy()


def _extract_prefixes(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (
        data[positions[:, None] + np.arange(PREFIX_BYTES)]
        .view(f"S{PREFIX_BYTES}")
        .ravel()
    )
