"""Tokenize text with a ``tokenizers`` file. Each worker caches token ids by word to avoid re-encoding repeated words."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from isopleth.llm.arrays import (
    binary_column,
    flat,
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
)
from isopleth.llm.words import string_hashes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes of text to encode per batch.
ENCODE_BYTES = 4 * 2**20

_CACHE_BYTES, _CACHE_SLOTS = 20 * 2**20, 2**22
_ID_BATCH_SIZE = 2**16
# Byte-level BPE maps printable Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_IS_PRINTABLE = np.array(
    [0x20 < byte < 0x7F or 0xA0 < byte != 0xAD for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def vocabulary_path(name: str, path: str | None = None) -> Path:
    """Return ``path`` if given, otherwise the path of the file ``name`` under TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to the folder that holds it."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], name))


class SharedTokenizer:
    """A tokenizer for use in Spark tasks. Its fixed-size definition is broadcast, so executors need no local file."""

    def __init__(self, spark: SparkSession, path: str | None = None, end_id: int = 0):
        definition = vocabulary_path(DEFAULT_TOKENIZER, path).read_text(
            encoding="utf-8"
        )
        self.end_id = end_id
        self.vocabulary = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.vocabulary <= 2**16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end token after each text, and the per-text offsets."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _WordEncoder(state["definition"], self.id_type)
        ids, offsets = state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _WordCache:
    """A fixed-size cache of token ids by word. Lookups find a slot by hash, then compare bytes to detect collisions."""

    def __init__(self, size: int, id_type: np.dtype):
        # A word has at least one byte, and at most one token per byte. Entry 0 is an empty sentinel that matches no word.
        self.text = np.empty(size, np.uint8)
        self.ids = np.empty(size, id_type)
        self.count = 1
        self.text_offsets, self.id_offsets = np.zeros((2, size + 2), np.int32)
        self.entries = np.zeros(_CACHE_SLOTS, np.int32)

    def has_room(self, size: int) -> bool:
        return int(self.text_offsets[self.count]) + size <= len(self.text)

    def find(self, words: pa.Array, slots: np.ndarray) -> np.ndarray:
        """Return each word's entry index, or 0 on a cache miss."""
        cached_words = pa.StringArray.from_buffers(
            self.count, pa.py_buffer(self.text_offsets), pa.py_buffer(self.text)
        )
        entries = self.entries.take(slots)
        return entries * pc.equal(cached_words.take(entries), words).to_numpy(
            zero_copy_only=False
        )

    def add(
        self, words: pa.Array, slots: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Insert words, overwriting their hash slots, and return their entry indices."""
        columns = (self.text, self.text_offsets, *flat(words)), (
            self.ids,
            self.id_offsets,
            ids,
            lengths_to_offsets(counts),
        )
        for buffer, offsets, values, value_offsets in columns:
            start = int(offsets[self.count])
            buffer[start : start + len(values)] = values
            offsets[self.count : self.count + len(value_offsets)] = (
                start + value_offsets
            )
        self.entries[slots] = entries = self.count + np.arange(len(words))
        self.count += len(words)
        return entries

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``entries`` and the token count of each entry."""
        counts = self.id_offsets[entries + 1] - self.id_offsets[entries]
        return self.ids[concat_ranges(self.id_offsets[entries], counts)], counts


class _WordEncoder:
    """Encodes word by word. Splits only where the pre-tokenizer always does, so the ids match whole-text encoding."""

    def __init__(self, definition: str, id_type: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_type = id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer_config = self.tokenizer.pre_tokenizer and json.loads(
            self.tokenizer.pre_tokenizer.__getstate__()
        )
        self.by_word = (
            self.tokenizer.normalizer is None
            and {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            <= (pre_tokenizer_config or {}).items()
            and not any(
                t.lstrip or t.rstrip or t.single_word or t.content.strip().isalpha()
                for t in added_tokens
            )
        )
        self.inside_added = {
            byte
            for token in added_tokens
            for byte in token.content.encode()[1:]
            if not chr(byte).isalpha()
        }
        self.cache = _WordCache(_CACHE_BYTES, id_type)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            ids, counts = self._encode_texts(texts)
            return ids, lengths_to_offsets(counts)
        data, text_offsets = flat(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = binary_column(data, word_offsets).dictionary_encode()
        distinct_ids, counts = self._encode_distinct(words.dictionary.view(pa.string()))

        word_indices = words.indices.to_numpy()
        starts = lengths_to_offsets(counts)
        token_offsets = lengths_to_offsets(counts.take(word_indices))
        ids = np.empty(token_offsets[-1], self.id_type)
        for start, stop in chunk_ranges(token_offsets, _ID_BATCH_SIZE):
            bounds = token_offsets[start : stop + 1]
            ids[bounds[0] : bounds[-1]] = distinct_ids.take(
                concat_ranges(starts.take(word_indices[start:stop]), np.diff(bounds))
            )
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the split offsets: between a Latin letter and an ASCII non-letter, and where whitespace begins."""
        padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
        prev2_byte = padded[:-2]
        prev_byte = padded[1:-1]
        next_byte = padded[2:]
        is_letter = ((padded | 0x20) >= ord("a")) & ((padded | 0x20) <= ord("z"))
        after_letter = is_letter[1:-1] | (
            (prev2_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
        )
        maybe_unicode_space = (prev_byte >= 0x80) & np.logical_or.reduce(
            [prev2_byte == marker for marker in _UNICODE_SPACE_BYTES]
        )
        is_boundary = after_letter & (next_byte < 0x80) & ~is_letter[2:]
        is_boundary |= (
            (prev_byte > 0x20)
            & ~maybe_unicode_space
            & ((next_byte == 0x20) | (next_byte == 0x0A))
        )
        for byte in self.inside_added:
            is_boundary &= next_byte != byte
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode and cache any missing words, then return the ids from the cache. The cache is reset when full."""
        data, offsets = flat(words)
        if not self.cache.has_room(len(data)):
            self.cache = _WordCache(max(_CACHE_BYTES, len(data)), self.id_type)
        slots = (
            string_hashes(data, offsets[:-1], np.diff(offsets)) % _CACHE_SLOTS
        ).view(np.int64)
        entries = self.cache.find(words, slots)
        misses = np.flatnonzero(entries == 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), _LATIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_plain], self._encode_plain_words),
            (misses[~is_plain], self._encode_texts),
        ):
            missing_words = words.take(indices)
            entries[indices] = self.cache.add(
                missing_words, slots[indices], *encode(missing_words)
            )
        return self.cache.ids_of(entries)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), self.id_type), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _encode_plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pass words that the pre-tokenizer would not split directly to the model, which is over twice as fast."""
        data, offsets = flat(words)
        mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        offsets = offsets.tolist()
        tokenize = self.tokenizer.model.tokenize
        ids = []
        token_offsets = [0]
        for start, stop in zip(offsets, offsets[1:]):
            ids += [token.id for token in tokenize(mapped_text[start:stop])]
            token_offsets.append(len(ids))
        return np.array(ids, self.id_type), np.diff(token_offsets)
