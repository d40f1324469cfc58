"""Encode texts as token ids with the ``tokenizers`` library, caching the results per word."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from latewing.llm import tasks

# Batch to amortize call overhead, but cap the size: the library holds roughly 100 bytes per token.
_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 128

# Approximate cache capacity per encoder. Common words appear early, so no eviction is needed.
MAX_CACHED_WORDS = 500_000
_MAX_CACHED_BYTES = 16 * 1024**2

# Lookup table of bytes that can end a character classified as whitespace in any Unicode version.
_SPACES = [*filter(str.isspace, map(chr, range(0x3001))), chr(0x180E), chr(0x200B)]
_MAY_END_SPACE = np.isin(np.arange(256), [space.encode()[-1] for space in _SPACES])


class Encoder:
    """Encodes whole texts without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(definition))
        self._known = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the offsets of each text's ids."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, offsets = tasks.as_bytes(texts)
        is_boundary = _is_word_start(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = tasks.from_bytes(data, boundaries).dictionary_encode()
        table_indices, ids, id_offsets = self._look_up(words.dictionary)
        word_indices = table_indices[words.indices.to_numpy()]
        lengths = np.diff(id_offsets)[word_indices]
        text_offsets = tasks.lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, offsets)
        ]
        return ids[tasks.concat_ranges(id_offsets[word_indices], lengths)], text_offsets

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode cache misses; return each word's lookup table index and the table's ids and offsets."""
        cached, ids, offsets = self._known
        indices = pc.index_in(words, cached).fill_null(-1).to_numpy().copy()
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(cached) + np.arange(len(uncached))
        new_ids, new_offsets = self._encode_words(uncached)
        ids = np.r_[ids, new_ids]
        offsets = np.r_[offsets, offsets[-1] + new_offsets[1:]]
        if (
            len(cached) < MAX_CACHED_WORDS
            and cached.nbytes + uncached.nbytes < _MAX_CACHED_BYTES
        ):
            self._known = pa.concat_arrays([cached, uncached]), ids, offsets
        return indices, ids, offsets

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate words where tokens are unaffected, encode them, then split by byte length."""
        data, offsets = tasks.as_bytes(words)
        is_boundary = ~_is_word_start(data)[offsets]
        is_boundary[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_each(tasks.from_bytes(data, offsets[is_boundary]))
        return ids, np.searchsorted(
            tasks.lengths_to_offsets(self._token_bytes[ids]), offsets
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays, lengths = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).cast(pa.string()).to_pylist()
            ids = [
                e.ids
                for e in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_arrays.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths += map(len, ids)
        return np.concatenate(id_arrays), tasks.lengths_to_offsets(
            np.array(lengths, np.int64)
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return a cached encoder, built once per worker."""
    return Encoder(definition)


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Flag offsets where a space follows non-whitespace; no byte-level token crosses this boundary."""
    is_start = np.zeros(len(data) + 1, dtype=bool)
    spaces = np.flatnonzero(data[1:] == ord(" "))
    is_start[spaces[~_MAY_END_SPACE[data[spaces]]] + 1] = True
    return is_start


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return the byte length per token id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    if (
        definition["normalizer"]
        or definition["model"].get("type") != "BPE"
        or definition["model"].get("end_of_word_suffix")
        or definition["model"].get("continuing_subword_prefix")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
            for t in added
        )
    ):
        return None
    sizes = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])
