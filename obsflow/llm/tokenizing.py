"""Tokenize text into token IDs using a ``tokenizers`` vocabulary file."""

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

_CACHE_BYTES = 2**25
_WORD_BATCH_SIZE = 256

# Texts longer than this are split at whitespace and encoded in chunks.
_PART_BYTES = 2**22
_SPACE = re.compile(rb"\s")

# Match words made of ASCII letters and of UTF-8-encoded Latin-1 letters, respectively.
_ASCII_WORD = r"^[a-z]+$"
_LATIN_WORD = r"^(?:[a-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"

# Bytes at or above this value can start a combining mark, which may compose differently with an
# uppercase letter than with its lowercase form.
_FIRST_MARK_BYTE = 0xCC

# A tokenizer that splits the probe text into these tokens ignores case and whitespace.
_PROBE_TEXT = " Ab,\tcD.\n\x0b\x0c\ref  "
_PROBE_TOKENS = ["ab", ",", "cd", ".", "ef"]

_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())


def default_tokenizer_path() -> str:
    """Return the path of the word-level vocabulary file in ``TOKENIZER_DIR``."""
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    return str(Path(folder) / "word_bpe_49k.json")


def _encode_token_ids(tokenizer: Tokenizer, text: bytes) -> list[int]:
    texts = [text.decode(errors="replace")]
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids


def _partition(words: pa.Array, pattern: str) -> tuple[pa.Array, pa.Array]:
    matches = pc.match_substring_regex(words, pattern)
    return words.filter(matches), words.filter(pc.invert(matches))


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while separator := _SPACE.search(text, start + _PART_BYTES):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


def _slice_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes between consecutive offsets as a binary array, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), offsets.size - 1, buffers)


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased words and the index of each text's first word.

    Splits on whitespace and before a comma or period that follows a letter.
    """
    data = np.frombuffer(bytearray(b" ").join([b"", *texts, b""]), np.uint8)
    upper_indices = np.flatnonzero(data - np.uint8(ord("A")) < 26)
    data[upper_indices[data[upper_indices + 1] < _FIRST_MARK_BYTE]] += ord("a") - ord(
        "A"
    )
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    is_letter = data - np.uint8(ord("a")) < 26
    is_letter[1:] |= (
        (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7) & (data[1:] >> 6 == 2)
    )
    is_punct_boundary = is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:] | is_punct_boundary)
    stops = np.flatnonzero(~is_space[:-1] & is_space[1:] | is_punct_boundary)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    words = _slice_at_offsets(data[~is_space], np.append(0, np.cumsum(stops - starts)))
    return words, np.searchsorted(starts, text_starts)


class Encoder:
    """Encode text as packed token IDs that match the tokenizer's output.

    The tokenizer definition is broadcast, so executors do not need access to the file.

    If the tokenizer ignores whitespace and case and uses an end-of-word suffix, a text's IDs are
    the concatenation of its words' IDs. Each distinct word is then encoded only once, which is
    much faster.
    """

    def __init__(self, spark: SparkSession, path: str, eos_token_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(
            eos_token_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self.dtype = np.dtype(np.uint16 if max_token_id < 2**16 else np.uint32)
        self._end = np.array([eos_token_id], self.dtype).tobytes()
        self._definition = spark.sparkContext.broadcast(definition)
        # Each worker keeps its copy of a broadcast, so cached words are reused across tasks.
        self._cache = spark.sparkContext.broadcast({})

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _word_ends(self) -> list[int]:
        """End-of-word token IDs, or an empty list if words cannot be encoded independently."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not (normalizer and splitter and suffix):
            return []
        tokens = [
            token
            for token, _ in splitter.pre_tokenize_str(
                normalizer.normalize_str(_PROBE_TEXT)
            )
        ]
        vocabulary = self._tokenizer.get_vocab() if tokens == _PROBE_TOKENS else {}
        return [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]

    @cached_property
    def _model_alone(self) -> Tokenizer:
        """Minimal tokenizer for lowercase ASCII words, which need no other preprocessing."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = WhitespaceSplit()
        return tokenizer

    def _encode_whole(self, text: bytes) -> bytes:
        return np.array(_encode_token_ids(self._tokenizer, text), self.dtype).tobytes()

    def _encode_letters(self, words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        """Batch-encode alphabetic words, relying on each having exactly one end-of-word token."""
        lines = map(
            b" ".join, batched(words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE)
        )
        ids = np.fromiter(
            chain.from_iterable(_encode_token_ids(tokenizer, line) for line in lines),
            self.dtype,
        )
        offsets = np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)
        return _slice_at_offsets(ids, offsets * self.dtype.itemsize)

    def _learn(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Encode words and return aligned ``(words, ids)`` arrays. Input order is not preserved."""
        ascii_words, other_words = _partition(words, _ASCII_WORD)
        latin_words, other_words = _partition(other_words, _LATIN_WORD)
        encoded = [
            self._encode_letters(ascii_words, self._model_alone),
            self._encode_letters(latin_words, self._tokenizer),
            pa.array(
                list(map(self._encode_whole, other_words.to_pylist())),
                pa.large_binary(),
            ),
        ]
        return pa.concat_arrays(
            [ascii_words, latin_words, other_words]
        ), pa.concat_arrays(encoded)

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        cache = self._cache.value
        cached = cache.get("words", _EMPTY_BINARY_ARRAY)
        cached_ids = cache.get("ids", _EMPTY_BINARY_ARRAY)
        indices = pc.index_in(cached, words)
        is_new = np.ones(len(words), bool)
        is_new[indices.drop_null()] = False
        new, new_ids = self._learn(words.filter(is_new))
        # Frequent words tend to be cached early, so nothing is evicted when the cache is full.
        if (
            sum(array.nbytes for array in (cached, cached_ids, new, new_ids))
            <= _CACHE_BYTES
        ):
            cache.update(
                words=pa.concat_arrays([cached, new]),
                ids=pa.concat_arrays([cached_ids, new_ids]),
            )
        order = np.argsort(
            np.concatenate([indices.drop_null(), pc.index_in(new, words)])
        )
        return pa.concat_arrays([cached_ids.filter(indices.is_valid()), new_ids]).take(
            order
        )

    def _encode_by_words(self, texts: list[bytes]) -> list[bytes]:
        words, text_offsets = _split_words(texts)
        dict_array = words.dictionary_encode()
        word_ids = self._encode_distinct(dict_array.dictionary).take(dict_array.indices)
        ids_by_text = pa.LargeListArray.from_arrays(text_offsets, word_ids)
        encoded = pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        # Special tokens are case-sensitive and must not be split, so texts that contain them
        # fall back to the full tokenizer.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        special_tokens = [token.content.encode().lower() for token in added_tokens]
        return [
            (
                self._encode_whole(text)
                if any(token in lowered for token in special_tokens)
                else ids
            )
            for text, lowered, ids in zip(texts, map(bytes.lower, texts), encoded)
        ]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text and append the EOS token ID. Invalid bytes decode as U+FFFD."""
        if not self._word_ends:
            return [self._encode_whole(text) + self._end for text in texts]
        chunk_iterators = [_iter_text_chunks(text) for text in texts]
        first_chunk_ids = self._encode_by_words(
            [next(chunks) for chunks in chunk_iterators]
        )
        return [
            b"".join(
                [
                    ids,
                    *(self._encode_by_words([chunk])[0] for chunk in remaining),
                    self._end,
                ]
            )
            for ids, remaining in zip(first_chunk_ids, chunk_iterators)
        ]
