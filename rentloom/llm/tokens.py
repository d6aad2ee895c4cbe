"""Shuffle-free token counting and encoding with a two-tier pre-token cache.

A BPE tokenizer never merges across pre-tokens (roughly, words), so a text's tokens are the concatenated tokens of its
pre-tokens, and a small set of pre-tokens covers most of any corpus. Each task checks a broadcast table of frequent
pre-tokens, then a worker-local cache, and calls the tokenizer only for cache misses. Both tiers have a fixed size.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from rentloom.llm.arrays import (
    SPACE,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_segments,
    expand_counts,
)
from rentloom.llm.corpus import prepare_workers, make_text_udf, text_or_empty

_FREQUENT_SLOTS = 1 << 18
_CACHE_SLOTS = 1 << 21
_MAX_TOKENS_PER_SLOT = 8

# Sample size and maximum text size for finding frequent pre-tokens. These affect performance only.
_SAMPLE_TEXTS = 1000
_SAMPLE_TEXT_BYTES = 8192

# Covers each kind of split point in contexts where some tokenizers merge across it.
_PROBE_TEXT = 'It\'s a test, 12 345 (no: "two").\nNext line;\n\n  of the   U.S. e.g.this\tcafé x?y! a.com 中文 end \n'


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTERS = _build_byte_mask(string.ascii_letters.encode())
_WORD_TERMINATORS = _build_byte_mask(b' \t\n\r.,;:!?)"')

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full ``text``.

    ``tokenizer_file`` is a JSON definition for the tokenizers library. Counts match that library's without added
    special tokens, truncation or padding. Null and empty texts count as 0. Rows are processed independently, so null
    ids and duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    encoder = broadcast_encoder(docs, tokenizer_file, with_ids=False)
    count_udf = make_text_udf(
        docs.sparkSession, lambda texts: encoder.value.count(texts), "bigint"
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count_udf("text").alias("n_tokens")
    )


def broadcast_encoder(
    docs: DataFrame, tokenizer_file: str, with_ids: bool
) -> Broadcast[Encoder]:
    """Broadcast an encoder with the frequent pre-tokens of ``docs``. Workers reuse it and its cache across tasks.

    The encoder is built on a worker because a process that loads the tokenizer never releases that memory.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    sc = docs.sparkSession.sparkContext
    sample = (
        docs.select("text")
        .where(octet_length("text") <= _SAMPLE_TEXT_BYTES)
        .take(_SAMPLE_TEXTS)
    )

    def build_encoder(texts: list[str]) -> Encoder:
        encoder = Encoder(definition, with_ids)
        encoder.learn_frequent(pa.array(texts, pa.string()))
        return encoder

    prepare_workers(docs.sparkSession)
    [encoder] = (
        sc.parallelize([[row[0] for row in sample]], 1).map(build_encoder).collect()
    )
    return sc.broadcast(encoder)


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at unambiguous word boundaries; return the pieces and each text's offsets into them.

    Splits occur before whitespace that follows a visible character, and between a letter and closing punctuation.
    Ambiguous boundaries are not split, so a piece may contain several of the tokenizer's pre-tokens.
    """
    data, text_offsets = flatten_bytes(texts)
    positions = np.flatnonzero(_WORD_TERMINATORS.take(data))
    prev_byte = data.take(positions - 1, mode="clip")
    second_prev_byte = data.take(positions - 2, mode="clip")
    follows_visible = (prev_byte > SPACE) & ~(
        (prev_byte >= 0x80) & _UNICODE_SPACE_BYTES.take(second_prev_byte)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] <= SPACE, follows_visible, _LETTERS.take(prev_byte)
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return to_binary_array(offsets, data).view(pa.string()), np.searchsorted(
        offsets, text_offsets
    )


class PreTokenTable:
    """A direct-mapped cache from a pre-token's 64-bit hash to its token count and, optionally, its token ids."""

    def __init__(self, n_slots: int, id_type: np.dtype | None):
        self.keys = np.zeros(n_slots, np.uint64)
        self.lengths = np.zeros(n_slots, np.uint8)
        self.ids = (
            None
            if id_type is None
            else np.zeros((n_slots, _MAX_TOKENS_PER_SLOT), id_type)
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return a hit mask for ``keys`` and each hit's token ids, or its token count if ids are not stored."""
        slots = self._slots(keys)
        found = self.keys[slots] == keys
        slots = slots[found]
        lengths = self.lengths[slots].astype(np.int32)
        if self.ids is None:
            return found, pa.array(lengths)
        entries, positions = expand_counts(lengths)
        return found, to_list_array(
            lengths_to_offsets(lengths), self.ids[slots[entries], positions]
        )

    def put(self, keys: np.ndarray, tokens: pa.ListArray) -> None:
        """Store entries that fit in a slot, evicting older ones. If new entries collide, keep the first."""
        offsets = tokens.offsets.to_numpy()
        lengths = np.diff(offsets)
        cacheable = np.flatnonzero(lengths <= _MAX_TOKENS_PER_SLOT)
        slots, first_indices = np.unique(
            self._slots(keys[cacheable]), return_index=True
        )
        selected = cacheable[first_indices]
        self.keys[slots], self.lengths[slots] = keys[selected], lengths[selected]
        if self.ids is not None:
            entries, positions = expand_counts(lengths[selected])
            self.ids[slots[entries], positions] = tokens.values.to_numpy()[
                offsets[selected][entries] + positions
            ]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(len(self.keys) - 1)).astype(np.intp)


class Encoder:
    """A tokenizer with a two-tier cache. Supports :meth:`encode` if ``with_ids`` is true, otherwise :meth:`count`.

    Falls back to whole texts if a probe shows that the tokenizer merges across :func:`pre_tokenize` boundaries.
    """

    def __init__(self, definition: str, with_ids: bool):
        self._definition = definition
        self.id_type = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._stored_type = self.id_type if with_ids else None
        self.frequent = PreTokenTable(_FREQUENT_SLOTS, self._stored_type)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" and ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
        self.cuts_texts = (
            self._tokenize(pre_tokenize(probe)[0]).flatten()
            == self._tokenize(probe).flatten()
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_cache")
        }

    def learn_frequent(self, texts: pa.Array) -> None:
        """Populate the first tier with pre-tokens that repeat in ``texts``, prioritising the most frequent."""
        counts = pc.value_counts(self._pieces(texts)[0]).sort("descending", by="counts")
        recurring = counts.field("values").filter(
            pc.greater(counts.field("counts"), 1)
        )[:_FREQUENT_SLOTS]
        self.frequent.put(
            hash_segments(*flatten_bytes(recurring)), self._tokenize(recurring)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        pieces, text_offsets = self._pieces(texts)
        return pa.array(
            np.diff(lengths_to_offsets(self._look_up(pieces).to_numpy())[text_offsets])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pieces, text_offsets = self._pieces(texts)
        tokens = self._look_up(pieces)
        return tokens.values.to_numpy(), tokens.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return (
            pre_tokenize(texts)
            if self.cuts_texts
            else (texts.fill_null(""), np.arange(len(texts) + 1))
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids or count from the first tier that has it, tokenizing and caching misses."""
        encoded = pieces.dictionary_encode()
        keys = hash_segments(*flatten_bytes(encoded.dictionary))
        misses = np.arange(len(keys))
        hits = []
        results = []
        for tier in (self.frequent, self._cache):
            found, result = tier.find(keys[misses])
            hits.append(misses[found])
            results.append(result)
            misses = misses[~found]
        tokens = self._tokenize(encoded.dictionary.take(misses))
        self._cache.put(keys[misses], tokens)
        results.append(tokens.value_lengths() if self._stored_type is None else tokens)
        result_indices = np.empty(len(keys), np.int64)
        result_indices[np.concatenate([*hits, misses])] = np.arange(len(keys))
        return pa.concat_arrays(results).take(
            result_indices[encoded.indices.to_numpy()]
        )

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            pieces.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [encoding.ids for encoding in encodings],
            pa.list_(pa.from_numpy_dtype(self.id_type)),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a worker on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> PreTokenTable:
        return PreTokenTable(_CACHE_SLOTS, self._stored_type)
