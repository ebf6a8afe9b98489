"""Render conversations with a chat template, and encode them as token ids with a loss mask."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
from tokenizers import AddedToken

from millrace.llm.token_offsets import create_offset_tokenizer
from millrace.llm.vocabularies import load_tokenizer


def _default_role_delimiters() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format. Each is encoded as a single special token."""

    begin: str = "<s>"
    # Opening and closing turn delimiters for each role.
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_role_delimiters
    )
    # Other roles are rendered by name, with delimiters before the role, between role and text, and after the text.
    other_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    @property
    def controls(self) -> list[str]:
        delimiters = [delimiter for pair in self.marks.values() for delimiter in pair]
        return list(dict.fromkeys([self.begin, *delimiters, *self.other_marks]))


class Escaper:
    r"""Keeps control strings out of texts, reversibly, by a backslash after their first character.

    ``</s>`` becomes ``<\/s>``, and that becomes ``<\\/s>``. All other text stays as it is, its backslashes included.
    """

    def __init__(self, controls: Sequence[str]) -> None:
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "control strings need at least two characters, and no backslash"
            )
        if any(control[0] in other[1:] for control in controls for other in controls):
            raise ValueError(
                "the first character of a control string may not be inside any control string"
            )
        lookarounds = "|".join(
            rf"(?<={re.escape(control[0])})(?=\\*{re.escape(control[1:])})"
            for control in controls
        )
        pattern = f"([{re.escape(''.join(control[0] for control in controls))}])(?:{lookarounds})"
        self._plain = re.compile(pattern)
        self._escaped = re.compile(pattern + r"\\")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)


def overlap_mask(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of tokens overlapping ``spans``. Both inputs must be sorted (start, stop) pairs for binary search."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    starts = np.searchsorted(token_spans[:, 1], spans[:, 0], "right")
    stops = np.searchsorted(token_spans[:, 0], spans[:, 1], "left")
    size = len(token_spans) + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )[:-1]
        > 0
    )


class ChatCodec:
    """Combines a chat template with a tokenizer. Decoding requires a lossless tokenizer, such as byte-level BPE."""

    def __init__(
        self, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
    ) -> None:
        tokenizer = load_tokenizer(tokenizer_path)
        # A post-processor would trim whitespace from the token offsets.
        tokenizer.post_processor = None
        tokenizer.add_special_tokens(
            [AddedToken(control, normalized=False) for control in template.controls]
        )
        self._template = template
        self._tokenizer = create_offset_tokenizer(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._controls = {
            token_id: token.content
            for token_id, token in added_tokens.items()
            if token.special
        }
        self._is_control = np.isin(
            np.arange(1 + max(tokenizer.get_vocab().values())), list(self._controls)
        )
        self._escaper = Escaper(list(self._controls.values()))
        self._roles = {opening: role for role, (opening, _) in template.marks.items()}

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        trained_roles: Collection[str],
        train_on_end: bool,
    ) -> tuple:
        """Return the rendered conversation and the character spans that contribute to the loss."""
        parts = [self._template.begin]
        loss_spans = []
        length = len(self._template.begin)
        for role, text in turns:
            prefix, sep, suffix = self._template.other_marks
            opening, closing = self._template.marks.get(role) or (
                prefix + self._escaper.escape(role) + sep,
                suffix,
            )
            parts += [opening, self._escaper.escape(text), closing]
            start = length + len(opening)
            length = length + sum(map(len, parts[-3:]))
            if role in trained_roles:
                loss_spans.append(
                    (start, length if train_on_end else length - len(closing))
                )
        return "".join(parts), np.array(loss_spans, np.int64).reshape(-1, 2)

    def encode(
        self, formatted: str, loss_spans: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a rendered conversation and a mask of the tokens that overlap ``loss_spans``."""
        token_ids, offsets = self._tokenizer.encode(formatted)
        return token_ids, overlap_mask(offsets, loss_spans)

    def _text_of(self, token_ids: np.ndarray) -> str:
        return self._escaper.unescape(self._tokenizer.decode(token_ids))

    def turns_of(self, token_ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token ids into (role, text) turns."""
        turns, role = [], None
        for start, stop in pairwise(
            np.flatnonzero(self._is_control.take(token_ids)).tolist()
        ):
            delimiter = self._controls[token_ids[start]]
            content_ids = token_ids[start + 1 : stop]
            if delimiter == self._template.other_marks[0]:
                role = self._text_of(content_ids)
            elif delimiter == self._template.other_marks[1] or delimiter in self._roles:
                turns.append(
                    (self._roles.get(delimiter, role), self._text_of(content_ids))
                )
        return turns

    def masked_texts(self, token_ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Decode each contiguous run of tokens selected by ``mask``."""
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return [self._text_of(token_ids[start:stop]) for start, stop in spans]
