"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece with length in ``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. Pieces are never compared, so every worker packs
its own documents in one pass, with one open sequence per class and no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.llm.runtime import Batches, Columns, map_batches, select_texts
from annals.llm.tokens import encoder_for, broadcast_tokenizer

_ID_BYTES = 4
_TOKENS_PER_BATCH = 1 << 20
_PIECE_TYPE = "struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder, which may be empty."""
        doc_id, start, doc_tokens, ids = self
        head = Piece(doc_id, start, doc_tokens, ids[:length].copy())
        return head, Piece(doc_id, start + length, doc_tokens, ids[length:])


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs pieces into sequences of ``capacity`` tokens, using ``classes`` size classes.

    A piece that would leave more than a ``slack`` fraction of its slot empty is split to fill a
    slot of the next class exactly. The last class holds the smallest pieces and any left over from
    the other classes at the end; these are concatenated and split at sequence boundaries.
    """

    capacity: int = 1024
    classes: int = 16
    slack: float = 1 / 32

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 2:
            raise ValueError(
                "packing needs a positive capacity and at least two classes"
            )

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        mixed_sequence: list[Piece] = []
        for piece in chain.from_iterable(map(self._slot_sized, documents)):
            size_class = self.capacity // len(piece.ids)
            if size_class >= self.classes:
                yield from self._lay(piece, mixed_sequence)
                continue
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield open_sequences.pop(size_class)
        for piece in chain.from_iterable(open_sequences.values()):
            yield from self._lay(piece, mixed_sequence)
        if mixed_sequence:
            yield mixed_sequence

    def _slot_sized(self, remainder: Piece) -> Iterator[Piece]:
        while length := min(len(remainder.ids), self.capacity):
            size_class = self.capacity // length
            slot_size = self.capacity // size_class
            if size_class < self.classes and length < slot_size * (1 - self.slack):
                length = self.capacity // (size_class + 1) or length
            piece, remainder = remainder.cut(length)
            yield piece

    def _lay(
        self, remainder: Piece, mixed_sequence: list[Piece]
    ) -> Iterator[list[Piece]]:
        while len(remainder.ids):
            free_capacity = self.capacity - sum(
                len(piece.ids) for piece in mixed_sequence
            )
            piece, remainder = remainder.cut(free_capacity)
            mixed_sequence.append(piece)
            if len(piece.ids) == free_capacity:
                yield mixed_sequence.copy()
                mixed_sequence.clear()


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Return one row per packed sequence, with its ``sequence_id``, ``ids`` and ``pieces``.

    Each text is tokenized in full and terminated with ``end_id``, and each token belongs to exactly
    one piece. Null text is treated as empty, duplicate rows and null ids are packed normally, and
    empty input produces no sequences. ``ids`` are little-endian unsigned 32-bit integers, padded to
    capacity with ``end_id``. Sequence ids are unique but not consecutive. Each partition is sorted
    before packing, so a retried task produces the same sequences.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    return map_batches(
        select_texts(documents).sortWithinPartitions("doc_id", "text"),
        partial(_pack_partition, packer, tokenizer, end_id),
        f"sequence_id bigint, ids binary, pieces array<{_PIECE_TYPE}>",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``ids`` sliced from the sequence.

    ``start`` is the piece's token offset in the document, and ``offset`` is that in the sequence.
    """
    first_byte = (F.col("offset") * _ID_BYTES + 1).cast("int")
    ids = F.substring("ids", first_byte, (F.col("length") * _ID_BYTES).cast("int"))
    return sequences.select(F.inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", ids
    )


def _pack_partition(
    packer: HarmonicPacker, tokenizer: Broadcast[str], end_id: int, batches: Batches
) -> Iterator[Columns]:
    encoded = encoder_for(tokenizer.value).documents(batches, end_id)
    packed = packer.pack(Piece(doc_id, 0, len(ids), ids) for doc_id, ids in encoded)
    next_id = TaskContext.get().partitionId() << 32
    padding = np.full(packer.capacity, end_id, "<u4")
    while sequences := list(islice(packed, _TOKENS_PER_BATCH // packer.capacity + 1)):
        ids, layouts = [], []
        for pieces in sequences:
            *offsets, n_tokens = accumulate(
                (len(piece.ids) for piece in pieces), initial=0
            )
            ids.append(b"".join([*(piece.ids for piece in pieces), padding[n_tokens:]]))
            layouts.append(
                [
                    (
                        piece.doc_id,
                        piece.start,
                        len(piece.ids),
                        piece.doc_tokens,
                        offset,
                    )
                    for piece, offset in zip(pieces, offsets, strict=True)
                ]
            )
        yield {
            "sequence_id": next_id + np.arange(len(ids)),
            "ids": ids,
            "pieces": layouts,
        }
        next_id += len(ids)
