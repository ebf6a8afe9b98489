"""Vectorised Arrow and NumPy helpers for processing batches of texts without creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_SIZE = 2**21


def slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` text bytes or list elements. An oversized row gets its own slice."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated bytes and per-text offsets."""
    before, after, separator = (
        pa.scalar(literal, pa.large_binary()) for literal in (before, after, b"")
    )
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()), after, separator
    )
    offsets = lengths_to_offsets(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2] or b"", np.uint8)[: offsets[-1]], offsets


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps every separator to a space."""
    return bytes(0x20 if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TABLE = build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words. Text ``i`` covers the word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        raw_bytes, text_starts = concat_text_bytes(texts, after=b" ")
        data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
        word_boundaries = np.flatnonzero(np.diff(data != 0x20, prepend=False))
        starts = word_boundaries[0::2].copy()
        stops = word_boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, stops, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        return to_binary_array(
            self.data[self.data != 0x20], lengths_to_offsets(self.stops - self.starts)
        ).view(pa.large_string())

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def runs(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each maximal run of selected words within a text."""
        indices = np.flatnonzero(word_mask)
        gapped_indices = indices + self.text_of(indices)
        return (
            indices[np.diff(gapped_indices, prepend=-2) != 1],
            indices[np.diff(gapped_indices, append=-2) != 1],
        )

    def spans(self, first_words: np.ndarray, last_words: np.ndarray) -> pa.ListArray:
        """Convert word ranges to ``start`` and ``stop`` code point offsets per text. The ranges must be sorted."""
        text_indices = self.text_of(first_words)
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).astype(np.int32)

        base = to_char_offsets(self.text_starts[text_indices])
        start = to_char_offsets(self.starts[first_words]) - base
        stop = to_char_offsets(self.stops[last_words]) - base
        return to_list_array(
            to_struct_array(start=start, stop=stop),
            np.searchsorted(text_indices, np.arange(len(self.bounds))),
        )
