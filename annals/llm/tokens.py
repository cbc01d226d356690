"""Text tokenization with a word-level cache, so each distinct word is tokenized once."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from annals.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
    chunk_texts,
)
from annals.llm.runtime import Batches

MAX_REMEMBERED_BYTES = 16 << 20

_ENCODE_BATCH_BYTES = 4 << 20
_WORDS_PER_CALL_BYTES = 1 << 13
# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,-./:;?'))
_PROBE_TEXT = "It's a  test of the \n 12 word-ends,  é ́ and so on . "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` JSON file so executors do not need access to its path."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    Pre-tokenizers start a new token at a space that follows a non-whitespace character, and at
    punctuation that follows a letter. Texts are split at these boundaries, and each word's token
    ids are stored in a size-limited cache. If splitting changes how the tokenizer encodes a probe
    text, texts are encoded without splitting.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._cuts = self._tokenizer.pre_tokenizer is not None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *(token.content for token in added_tokens)])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._cuts &= self.encode(pa.array([probe]))[0].tolist() == expected_ids

    def documents(
        self, batches: Batches, eos_id: int
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's ``doc_id`` and the token ids of its ``text``, with ``eos_id`` appended."""
        for batch in split_batches_by_bytes(batches, limit=_ENCODE_BATCH_BYTES):
            ids, offsets = self.encode(batch["text"])
            ends = offsets[1:] + np.arange(1, len(offsets))
            ids_with_eos = np.split(np.insert(ids, offsets[1:], eos_id), ends[:-1])
            yield from zip(batch["doc_id"].to_pylist(), ids_with_eos, strict=True)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = (
            _word_offsets(data, text_offsets) if self._cuts else np.unique(text_offsets)
        )
        n_cached = len(self._words)
        encoded_words = pa.concat_arrays(
            [self._words, from_byte_buffer(data, word_offsets)]
        ).dictionary_encode()
        self._learn(encoded_words.dictionary[n_cached:])
        self._words = encoded_words.dictionary
        cache_indices = encoded_words.indices.to_numpy()[n_cached:]
        sizes = self._sizes.take(cache_indices)
        ids = self._ids.take(
            concat_ranges(sizes_to_offsets(self._sizes).take(cache_indices), sizes)
        )
        return ids, sizes_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)]

    def _learn(self, words: pa.Array) -> None:
        ids, sizes = [self._ids], [self._sizes]
        for chunk in chunk_texts(words, _WORDS_PER_CALL_BYTES):
            values = words[chunk].to_numpy(zero_copy_only=False)
            strings = [value.decode(errors="replace") for value in values]
            encoding = self._tokenizer.encode(
                strings, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            sizes.append(
                np.bincount(
                    np.array(encoding.word_ids, np.intp), minlength=len(strings)
                )
            )
        self._ids, self._sizes = np.concatenate(ids), np.concatenate(sizes)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._sizes = np.empty(0, "<u4"), np.empty(0, np.int64)


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    previous_bytes = data[spaces - 1]
    follows_unicode_space = (previous_bytes >= 0x80) & np.isin(
        data[spaces - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[(previous_bytes > ord(" ")) & ~follows_unicode_space]] = True
    punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
