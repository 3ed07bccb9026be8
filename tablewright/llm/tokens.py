"""Tokenize texts with a ``tokenizers`` file, caching the token ids of each distinct word."""

import functools
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablewright.errors import ConfigError
from tablewright.llm.arrays import lengths_to_offsets, flatten, to_binary_array
from tablewright.llm.batches import Batches, slice_batches, map_batches

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Storage format of token ids in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 6 << 20
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 4096

# Possible UTF-8 lead bytes of Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


class EncodedBatch(NamedTuple):
    """A batch of tokenized documents: document ids, concatenated tokens and document offsets."""

    doc_ids: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(folder) / name)


def map_encoded(
    texts: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    func: Callable[[Iterator[EncodedBatch]], Batches],
    schema: pa.Schema,
) -> DataFrame:
    """Tokenize each partition's texts, append ``eos_token_id`` to each, and apply ``func``.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    spark_context = texts.sparkSession.sparkContext
    definition = spark_context.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Batches) -> Iterator[EncodedBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            tokens, offsets = _get_cached_encoder(definition.value).encode(
                batch["text"], eos_token_id
            )
            # Arrow's pool would otherwise retain the pages of old copies of the encoder's cache.
            pa.default_memory_pool().release_unused()
            yield EncodedBatch(batch["doc_id"], tokens, offsets)

    return map_batches(texts, lambda batches: func(encode_batches(batches)), schema)


class Encoder:
    """Caching encoder whose ids match tokenizing whole texts without adding special tokens.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at guaranteed
    boundaries and the token ids of each part are cached, up to a fixed number of bytes.
    Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._splits = _splits_on_word_boundaries(config)
        added_lead_bytes = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        self._opens_word = ~np.isin(
            np.arange(256), list(_WHITESPACE_LEAD_BYTES + added_lead_bytes)
        )
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(
        self, texts: pa.Array, eos_token_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets, with ``eos_token_id`` after each text."""
        data, text_offsets = flatten(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        parts = to_binary_array(data, split_offsets).dictionary_encode()
        ids, part_offsets = flatten(self._ids_of(parts.dictionary).take(parts.indices))
        token_offsets = (
            part_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            ids.view(TOKEN_ID_DTYPE), token_offsets[1:], eos_token_id
        ), token_offsets + np.arange(len(token_offsets))

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark split points before a word's leading space and between a-z and a comma or period."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits:
            prev_bytes, next_bytes = data[:-1], data[1:]
            is_punctuation = (next_bytes == ord(",")) | (next_bytes == ord("."))
            is_boundary[1:-1] = (
                is_punctuation & (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
            )
            space_idx = np.flatnonzero(prev_bytes == ord(" "))
            is_boundary[space_idx] = self._opens_word[next_bytes[space_idx]]
        return is_boundary

    def _ids_of(self, parts: pa.BinaryArray) -> pa.BinaryArray:
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache: the earliest entries tend to be the most frequent.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        part_idx = pc.index_in(self._known, parts).fill_null(len(parts)).to_numpy()
        cache_idx = np.full(len(parts) + 1, -1)
        cache_idx[part_idx] = np.arange(len(part_idx))
        cache_misses = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[cache_misses] = len(self._known) + np.arange(len(cache_misses))

        uncached = parts.take(cache_misses)
        batches = [
            uncached[i : i + _WORDS_PER_CALL]
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        ]
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._tokenize, batches)]
        )
        self._known = pa.concat_arrays([self._known, uncached])
        return self._known_ids.take(cache_idx[:-1])

    def _tokenize(self, parts: pa.BinaryArray) -> pa.BinaryArray:
        texts = parts.view(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return to_binary_array(ids.values.to_numpy().astype(TOKEN_ID_DTYPE), offsets)


@functools.lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return the worker's encoder, reusing it and its token cache across tasks."""
    return Encoder(definition)


def _splits_on_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or delimiter in token["content"]
            for token in config["added_tokens"]
            for delimiter in " ,."
        )
    )
