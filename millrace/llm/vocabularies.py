"""Vocabulary file lookup and bulk text encoding with the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from millrace.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets

_WORD_CACHE_SIZE = 2**20
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 256


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, regardless of the file's settings."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def disable_tokenizer_parallelism() -> None:
    """Default to single-threaded encoding: a task has one core, but ``tokenizers`` starts a thread per machine core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class TextEncoder:
    """Encode full texts to the same token ids as ``tokenizers``, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. In that case each distinct word is encoded
    only once per batch and the first million words are cached, which is several times faster.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = load_tokenizer(path)
        self._known: dict[str, bytes] = {}
        self._separator = None
        if self._encodes_words_alone():
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._separator = self._tokenizer.token_to_id("\n")

    def _encodes_words_alone(self) -> bool:
        def encode_text(text: str) -> list[int]:
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        probe = " Of the\tsame,  1 2\n\nkind \v. \f\r"
        has_whitespace_token = any(
            token.split() != [token] for token in self._tokenizer.get_vocab()
        )
        return not has_whitespace_token and encode_text(probe) == list(
            chain.from_iterable(map(encode_text, probe.split()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if self._separator is None:
            return self._by_library(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        ids_by_word = self._ids_of_words(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(encoded.indices)
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _by_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        disable_tokenizer_parallelism()
        ids = [
            np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )
            for text in texts
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids as bytes, batching many separator-terminated words per tokenizer call."""
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._by_library(
            [
                "\n".join([*words[start : start + _WORDS_PER_CALL], ""])
                for start in batch_starts
            ]
        )
        ends = np.flatnonzero(ids == self._separator)
        packed = to_binary_array(
            np.delete(ids, ends),
            ids.itemsize * np.append(0, ends - np.arange(len(ends))),
        )
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _ids_of_words(self, words: list[str]) -> pa.ListArray:
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._packed_ids([words[i] for i in cache_misses]),
            strict=True,
        ):
            packed[i] = ids
        if len(self._known) < _WORD_CACHE_SIZE:
            cacheable = (
                i for i in cache_misses if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
            )
            self._known.update((words[i], packed[i]) for i in cacheable)
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return to_list_array(
            np.frombuffer(b"".join(packed), np.uint32), lengths_to_offsets(lengths)
        )
