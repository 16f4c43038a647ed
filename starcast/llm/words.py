"""Flat array representations of texts and words, for vectorised processing without per-byte or per-word Python loops."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rehash,
    find_true_runs,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Non-ASCII word separators as (low, high, encoded length), where low and high bound the first two UTF-8 bytes.
_SEPARATOR_RANGES = (
    (0xC280, 0xC2BF, 2),  # Latin-1 punctuation and signs
    (
        0xE280,
        0xE2AF,
        3,
    ),  # general punctuation, currency signs, arrows and other symbols
    (0xE380, 0xE380, 3),  # CJK punctuation
    (0xF09F, 0xF09F, 4),  # emoji
)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII digits."""
    return (data >= ord("0")) & (data <= ord("9"))


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes and offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lower-cased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.data | is_upper.view(np.uint8) << 5, self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as byte ranges into ``data``. ``offsets`` holds the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def whole(cls, texts: Texts) -> "Words":
        """Treat each text as a single word."""
        return cls(
            texts.data,
            texts.offsets[:-1],
            texts.offsets[1:],
            np.arange(len(texts.offsets)),
        )

    @classmethod
    def between_spaces(cls, texts: Texts) -> "Words":
        """Split on ASCII whitespace only; punctuation remains part of the words."""
        data = texts.data
        return cls._from_mask(
            texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), texts.offsets
        )

    @classmethod
    def alphanumeric(cls, texts: Texts) -> "Words":
        """Extract runs of letters, and numbers such as ``1,200.5``, from valid UTF-8. Punctuation is dropped."""
        data = texts.data
        is_letter = ((data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))) | (
            data >= 0x80
        )
        lead_positions = np.flatnonzero(data[:-1] >= 0xC2)
        prefixes = (
            data[lead_positions].astype(np.uint16) << 8 | data[lead_positions + 1]
        )
        for low, high, length in _SEPARATOR_RANGES:
            is_letter[
                lead_positions[(prefixes >= low) & (prefixes <= high), None]
                + np.arange(length)
            ] = False
        is_number = is_digit(data)
        is_number[1:-1] |= (
            is_number[:-2]
            & is_number[2:]
            & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
        )
        is_nonempty = np.diff(texts.offsets) > 0
        for edge_positions in (
            texts.offsets[:-1][is_nonempty],
            texts.offsets[1:][is_nonempty] - 1,
        ):
            is_number[edge_positions] = is_digit(data[edge_positions])
        split_points = np.concatenate(
            [texts.offsets, np.flatnonzero(is_number[1:] != is_number[:-1]) + 1]
        )
        return cls._from_mask(texts, is_letter | is_number, split_points)

    @classmethod
    def _from_mask(
        cls, texts: Texts, word_mask: np.ndarray, split_points: np.ndarray
    ) -> "Words":
        starts, ends = find_true_runs(word_mask, split_points)
        return cls(texts.data, starts, ends, np.searchsorted(starts, texts.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = rehash(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )
        long_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        chunks = (
            windows[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            rehash(mix64(chunks), chunk_offsets),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``length``-byte prefix hashes of words at least that long. ``length`` must not exceed 8."""
        word_indices = np.flatnonzero(self.ends - self.starts >= length)
        return word_indices, mix64(
            sliding_uint64(self.data)[self.starts[word_indices]]
            & _LOW_BYTE_MASKS[length]
        )

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        bounds = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        return Texts(self.data, bounds).to_arrow().take(np.arange(0, 2 * len(self), 2))
