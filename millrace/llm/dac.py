"""Token files encoded with directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is split into chunks, lowest bits first. Level 0 holds the first chunk of every id, level 1 the second
chunk of the ids that have one, and so on. Each level has a continuation bitmap and a rank directory over it. The
rank of an id's bit is its index in the next level, so any id can be looked up in a few small reads without decoding
its neighbours.

File layout, with all numbers stored as little-endian 64-bit integers:

    "MILLDAC1", number of levels, of documents, and of leading documents with a null id
    per level: chunk width in bits, number of chunks
    the document ids, then the end offset of each document
    per level: the chunks; and except in the last level, the bitmap and the set bit count before each 512-bit block
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import lengths_to_offsets

# The 4,096 most frequent tokens fit in one level, and vocabularies of up to 65,536 tokens fit in two.
CHUNK_WIDTHS = (12, 4, 4, 12)

_MAGIC = b"MILLDAC1"
_RANK_BITS = 512
_INT64_DTYPE = np.dtype("<i8")


def check_widths(widths: Sequence[int]) -> None:
    if sum(widths) != 32 or any(width <= 0 or width % 4 for width in widths):
        raise ValueError(
            f"chunk widths must be multiples of 4 that add up to 32, not {widths}"
        )


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the lowest ``width`` bits of each value into a contiguous byte array."""
    stride = width // 4
    n_nibbles = len(values) * width // 4
    nibbles = np.zeros(n_nibbles + n_nibbles % 2, np.uint8)
    for i in range(stride):
        nibbles[i:n_nibbles:stride] = (values >> 4 * i).astype(np.uint8) & 15
    return nibbles[0::2] | nibbles[1::2] << 4


def write_file(
    sink: BinaryIO,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    token_ids: np.ndarray,
    widths: Sequence[int],
) -> None:
    """Write a token file from the documents' ``lengths`` and their concatenated unsigned 32-bit ``token_ids``."""
    levels, sections = [], []
    for width in widths:
        levels += [width, len(token_ids)]
        sections.append(_pack_bits(token_ids, width))
        has_next_chunk = token_ids >= 2**width
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(
            np.pad(has_next_chunk, (0, -len(token_ids) % _RANK_BITS)), bitorder="little"
        )
        popcounts = (
            np.bitwise_count(bitmap.view(np.uint64))
            .reshape(-1, _RANK_BITS // 64)
            .sum(axis=1, dtype=np.int64)
        )
        sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype(_INT64_DTYPE)]
        token_ids = token_ids[has_next_chunk] >> width
    header = [len(levels) // 2, len(doc_ids), doc_ids.null_count, *levels]
    sink.write(_MAGIC)
    sink.write(
        np.concatenate([header, doc_ids.fill_null(0), lengths_to_offsets(lengths)[1:]])
        .astype(_INT64_DTYPE)
        .tobytes()
    )
    for section in sections:
        sink.write(section.tobytes())


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int

    @property
    def bitmap_at(self) -> int:
        return self.chunks_at + -(-self.count * self.width // 8)

    @property
    def ranks_at(self) -> int:
        return self.bitmap_at + -(-self.count // _RANK_BITS) * _RANK_BITS // 8

    @property
    def end(self) -> int:
        return self.ranks_at + -(-self.count // _RANK_BITS) * _INT64_DTYPE.itemsize


class TokenFile:
    """Random-access reader for an open token file. Only the header is read eagerly."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        if self._bytes(0, len(_MAGIC)).tobytes() != _MAGIC:
            raise ValueError("not a token file")
        n_levels, self._n_documents, self._n_without_id = self._numbers(
            len(_MAGIC), 3
        ).tolist()
        levels_offset = len(_MAGIC) + 3 * _INT64_DTYPE.itemsize
        self._documents_at = levels_offset + 2 * n_levels * _INT64_DTYPE.itemsize
        self._levels, offset = (
            [],
            self._documents_at + 2 * self._n_documents * _INT64_DTYPE.itemsize,
        )
        for width, count in (
            self._numbers(levels_offset, 2 * n_levels).reshape(-1, 2).tolist()
        ):
            self._levels.append(_Level(width, count, offset))
            offset = self._levels[-1].end

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        return int(self.tokens(index, index + 1)[0])

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets within the file."""
        doc_ids, ends = self._numbers(
            self._documents_at, 2 * self._n_documents
        ).reshape(2, -1)
        return pa.array(
            doc_ids, mask=np.arange(len(doc_ids)) < self._n_without_id
        ), np.concatenate([[0], ends])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``. Their chunks are contiguous, so a level needs one rank query."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"tokens {start} to {stop} of {len(self)}")
        return self._from_level(0, start, stop)

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        ids = self._chunks(level, start, stop)
        if depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, _RANK_BITS)
            bitmap = self._bytes(
                level.bitmap_at + (start - bit_offset) // 8,
                -(-(bit_offset + len(ids)) // 8),
            )
            bits = np.unpackbits(
                bitmap, count=bit_offset + len(ids), bitorder="little"
            ).view(bool)
            if len(continuation_indices := np.flatnonzero(bits[bit_offset:])):
                rank = int(
                    self._numbers(level.ranks_at + block * _INT64_DTYPE.itemsize, 1)[0]
                    + bits[:bit_offset].sum()
                )
                ids[continuation_indices] |= (
                    self._from_level(depth + 1, rank, rank + len(continuation_indices))
                    << level.width
                )
        return ids

    def _chunks(self, level: _Level, start: int, stop: int) -> np.ndarray:
        stride = level.width // 4
        first_byte, nibble_start = divmod(start * stride, 2)
        nibble_stop = nibble_start + (stop - start) * stride
        data = self._bytes(level.chunks_at + first_byte, -(-nibble_stop // 2))
        nibbles = np.empty(2 * len(data), np.uint8)
        nibbles[0::2], nibbles[1::2] = data & 15, data >> 4
        return sum(
            nibbles[nibble_start + i : nibble_stop : stride].astype(np.uint32) << 4 * i
            for i in range(stride)
        )

    def _bytes(self, offset: int, count: int) -> np.ndarray:
        self._source.seek(offset)
        return np.frombuffer(self._source.read(count), np.uint8)

    def _numbers(self, offset: int, count: int) -> np.ndarray:
        return self._bytes(offset, count * _INT64_DTYPE.itemsize).view(_INT64_DTYPE)
