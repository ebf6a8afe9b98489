"""Tokenizers that return the character offsets of each token."""

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from millrace.llm.vocabularies import disable_tokenizer_parallelism

# Pre-tokenization pattern that a byte-level BPE applies before merging bytes.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map these bytes to the same code points, and the rest to consecutive ones from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)
_LONG_RUN = re.compile(r"(?<!\S)\S{2048}|(?<!\s)\s{2048}")


class OffsetTokenizer:
    """Offset-tracking wrapper for any tokenizer from the ``tokenizers`` library."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the full text's token ids and (start, stop) offsets in code points. Tokens can share a code point."""
        disable_tokenizer_parallelism()
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.int32), np.fromiter(
            encoding.offsets, (np.int64, 2), len(encoding)
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping special tokens."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=True)


class ByteOffsetTokenizer(OffsetTokenizer):
    """Fast path for plain byte-level BPE, several times faster than ``OffsetTokenizer``.

    The tokens concatenate to the original text, so offsets are cumulative sums of token lengths and need not be
    tracked through the merges. Only the token ids are needed, and ``tiktoken`` computes those.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        special_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        ranks = {
            token.translate(_NON_PRINTABLE_BYTES).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
            if token not in special_tokens
        }
        self._encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

        vocab_size = 1 + max([*ranks.values(), *special_tokens.values()])
        self._bytes = np.full(vocab_size, b"", object)
        self._chars_begun = np.zeros(vocab_size, np.int64)
        self._begins_inside = np.zeros(vocab_size, bool)
        for token, token_id in ranks.items():
            is_lead_byte = [byte & 0xC0 != 0x80 for byte in token]
            self._bytes[token_id] = token
            self._chars_begun[token_id], self._begins_inside[token_id] = (
                sum(is_lead_byte),
                not is_lead_byte[0],
            )
        self._chars_begun[list(special_tokens.values())] = list(
            map(len, special_tokens)
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        # On very long words tiktoken can take quadratic time or overflow its stack.
        if _LONG_RUN.search(text):
            return super().encode(text)
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.intp
        )
        char_counts = self._chars_begun[ids]
        stops = char_counts.cumsum()
        return (
            ids.astype(np.int32),
            np.array([stops - char_counts - self._begins_inside[ids], stops]).T,
        )

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self._bytes.take(ids).tolist()).decode(errors="replace")


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for a byte-level BPE that uses only standard pre-tokenization and applies merges in token id order."""
    model, pre_tokenizer, decoder = (
        config[name] or {} for name in ("model", "pre_tokenizer", "decoder")
    )
    if [component.get("type") for component in (model, pre_tokenizer, decoder)] != [
        "BPE",
        "ByteLevel",
        "ByteLevel",
    ]:
        return False
    options = [
        config["normalizer"],
        config["post_processor"],
        pre_tokenizer["add_prefix_space"],
    ]
    options += [
        not pre_tokenizer["use_regex"],
        *(not token["special"] for token in config["added_tokens"]),
    ]
    options += [
        model[name]
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    added_tokens = {token["content"] for token in config["added_tokens"]}
    tokens = sorted(model["vocab"].keys() - added_tokens, key=model["vocab"].get)
    return (
        not any(options)
        and len(tokens) >= 0x100
        and tokens[0x100:] == list(map("".join, model["merges"]))
    )


def create_offset_tokenizer(tokenizer: Tokenizer) -> OffsetTokenizer:
    """Return the fastest ``OffsetTokenizer`` implementation that supports ``tokenizer``."""
    is_plain = _is_plain_byte_bpe(json.loads(tokenizer.to_str()))
    return ByteOffsetTokenizer(tokenizer) if is_plain else OffsetTokenizer(tokenizer)
