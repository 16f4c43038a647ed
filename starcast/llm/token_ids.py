"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

A byte-level tokenizer never merges across word boundaries. Texts are therefore split into words, and each
worker caches their ids and calls the library only on cache misses, which produces the same ids several
times faster. Any other kind of tokenizer encodes whole texts.
"""

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm.arrays import slice_batches, lengths_to_offsets
from starcast.llm.words import Texts, Words

# A worker clears its cache of words and token ids once the cache exceeds this size.
MEMORY_BYTES = 2**26

_MAX_BATCH_BYTES = 2**22
_WORDS_PER_RUN = 32
_BLANKS, _STOPS = b" \t\n\r", b".,;:!?"
# UTF-8 lead byte ranges covering all non-ASCII whitespace, keyed by encoded length.
_WHITESPACE_LEAD_BYTES = {2: (0xC2, 0xC2), 3: (0xE1, 0xE3)}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``. With ``plain_specials``, special tokens in the input are encoded as plain text."""

    definition: str
    plain_specials: bool = False

    @classmethod
    def from_file(cls, path: str, plain_specials: bool = False) -> "Vocabulary":
        """Load the file on the driver. Its contents are shipped to the executors with the job."""
        return cls(Path(path).read_text(encoding="utf-8"), plain_specials)

    @property
    def digest(self) -> str:
        """The SHA-256 of the definition, used to identify which vocabulary stored ids were written with."""
        return hashlib.sha256(self.definition.encode()).hexdigest()

    def token_bytes(self) -> np.ndarray | None:
        """Return the byte length of each token id, or None if a word's ids might depend on the surrounding words."""
        config = json.loads(self.definition)
        delimiters = set(_BLANKS + _STOPS)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or model.get("type") != "BPE"
        ):
            return None
        incompatibilities = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            ),
            set(ByteLevel.alphabet()).difference(model["vocab"]),
            *(
                token[flag]
                for token in added_tokens
                for flag in ("lstrip", "rstrip", "single_word")
            ),
            *(
                delimiters.intersection(token["content"].encode())
                for token in added_tokens
            ),
        ]
        if any(incompatibilities):
            return None
        lengths = {
            token_id: len(token_text) for token_text, token_id in model["vocab"].items()
        }
        lengths.update(
            {token["id"]: len(token["content"].encode()) for token in added_tokens}
        )
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer, disabling any truncation or padding configured in the definition."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer


class Encoder:
    """Per-worker batch encoder. Uses a word-level cache if ``token_bytes`` is given, and otherwise encodes whole texts."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray | None):
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the concatenated token ids and the per-text offsets."""
        if self._token_bytes is None:
            return self._ask_library(texts)
        text_bytes = Texts.of(texts)
        boundaries = np.flatnonzero(_is_boundary(text_bytes))
        ids_per_word = self._recall(Texts(text_bytes.data, boundaries).to_arrow())
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(boundaries, text_bytes.offsets)
            ],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        encoded = words.dictionary_encode()
        cache_indices = self._numbers_of(encoded.dictionary)
        return self._ids.take(cache_indices).take(encoded.indices)

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, inserting misses. Hash matches are verified against the word."""
        hashes = Words.whole(Texts.of(words)).hashes()
        order = np.argsort(hashes)
        cache_indices = np.empty(len(words), np.int32)
        positions = np.searchsorted(self._hashes, hashes[order])
        cache_indices[order] = self._numbers[positions]
        is_miss = np.asarray(pc.not_equal(self._words.take(cache_indices), words))[
            order
        ]
        if len(miss_indices := order[is_miss]):
            cache_indices[miss_indices], new_words = len(self._words) + np.arange(
                len(miss_indices)
            ), words.take(miss_indices)
            self._hashes = np.insert(
                self._hashes, positions[is_miss], hashes[miss_indices]
            )
            self._numbers = np.insert(
                self._numbers, positions[is_miss], cache_indices[miss_indices]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._learn(Texts.of(new_words))])
        return cache_indices

    def _forget(self) -> None:
        """Reset the cache to a sentinel (the empty word with the maximum hash) that keeps every search in bounds."""
        self._words, self._ids = pa.array([b""]), pa.array([[]], pa.list_(pa.int32()))
        self._hashes, self._numbers = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _learn(self, words: Texts) -> pa.Array:
        """Tokenise uncached words in concatenated runs for speed, then split the ids per word by token byte length."""
        is_run_start = ~_is_boundary(Texts(words.data, words.offsets[:0]))[
            words.offsets
        ]
        is_run_start[::_WORDS_PER_RUN] = True
        ids, _ = self._ask_library(
            Texts(words.data, words.offsets[is_run_start]).to_arrow()
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
            ids,
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_pylist()
        ids_per_text = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in strings
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.int32
        ), lengths_to_offsets(list(map(len, ids_per_text)))


def encode_in_order(texts: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Encode rows of ``doc_id`` and a valid UTF-8 ``body`` as token ``ids`` terminated by ``end_id``.

    Row order is preserved. Also returns ``n_tokens`` and ``offset``, the token count of preceding rows in the partition.
    """
    sc = texts.sparkSession.sparkContext
    broadcast_state = sc.broadcast(
        {"vocabulary": astuple(vocabulary), "token_bytes": vocabulary.token_bytes()}
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so tokenizer threads would only oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # A worker reuses its copy of a broadcast value across tasks, so storing the encoder there preserves its cache.
        worker_state = broadcast_state.value
        tokens_emitted = 0
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                Vocabulary(*worker_state["vocabulary"]).tokenizer(),
                worker_state["token_bytes"],
            )
        for batch in slice_batches(batches, _MAX_BATCH_BYTES):
            ids, raw_offsets = worker_state["encoder"].encode(batch["body"])
            offsets = raw_offsets + np.arange(len(raw_offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "offset": tokens_emitted + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(
                        offsets, np.insert(ids, raw_offsets[1:], end_id)
                    ),
                }
            )
            tokens_emitted += offsets[-1]

    return texts.mapInArrow(
        encode_partition,
        "doc_id BIGINT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>",
    )


def _is_boundary(texts: Texts) -> np.ndarray:
    """Flag the byte offsets where a text starts or ends, whitespace starts, or ``_STOPS`` punctuation follows an ASCII letter."""
    data = texts.data
    boundary_mask = np.zeros(len(texts.data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    can_end_word = data > ord(" ")
    for length, (low, high) in _WHITESPACE_LEAD_BYTES.items():
        can_end_word[length - 1 :] &= data[: 1 - length] - np.uint8(low) > high - low
    boundary_mask[1:-1] = can_end_word[:-1] & _is_in(data[1:], _BLANKS) | is_letter[
        :-1
    ] & _is_in(data[1:], _STOPS)
    boundary_mask[texts.offsets] = True
    return boundary_mask


def _is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for value in values:
        mask |= data == value
    return mask
