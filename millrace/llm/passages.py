"""Split a file into passages that may contain a licence notice. Passages never start or end mid-word."""

import re
from collections.abc import Callable, Iterator, Set
from itertools import groupby

# Passage types, ordered from narrowest to widest.
SENTENCE, BLOCK, TITLE, HEADER, WHOLE_FILE = range(5)

_TITLE = re.compile(r"\s*+[^\n]*+\s*+[^\n,]*+")
_LEADING_COMMENTS = re.compile(
    r"(?:\s*+(?:/\*.*?\*/|<!--.*?-->|(?:#|//|--|;)[^\n]*+))*+", re.DOTALL
)
_DELIMITERS = [
    ("/*", "*/"),
    ("<!--", "-->"),
    ('"""', '"""'),
    ("'''", "'''"),
    ("(*", "*)"),
    ("{-", "-}"),
]
# Match each comment style separately so that an unclosed delimiter can't hide comments of another style.
_COMMENTS = [
    *(
        re.compile(rf"{re.escape(start)}.*?(?:{re.escape(end)}|\Z)", re.DOTALL)
        for start, end in _DELIMITERS
    ),
    re.compile(r"(?:^[ \t]*+(?:#|//|--|[;%!])[^\n]*+\n?)++", re.MULTILINE),
]
_SENTENCE = re.compile(r"""(?=\S)(?:[^.!?]++|[.!?](?!["')\]]*+\s))*+[.!?]?""")
_WORD = re.compile(r"\d++(?:\.\d++)*+|[^\W\d_]++")
_NOT_ASCII = re.compile(r"[^\x00-\x7f]+")


def _letters_only(run: re.Match) -> str:
    return (
        run[0]
        if run[0].isalpha()
        else "".join(char if char.isalpha() else " " for char in run[0])
    )


def words_of(text: str) -> list[str]:
    """Split text into lowercase words and numbers, preserving dots within numbers."""
    normalized = text.lower().replace("licence", "license")
    return _WORD.findall(
        normalized
        if normalized.isascii()
        else _NOT_ASCII.sub(_letters_only, normalized)
    )


def extract_raw_words(text: str) -> set[str]:
    """Return the distinct words with their original case and spelling."""
    return set(_WORD.findall(text))


def _group_consecutive_lines(
    lines: list[str], predicate: Callable[[str], object]
) -> list[str]:
    return [
        "\n".join(run)
        for is_match, run in groupby(lines, lambda line: bool(predicate(line)))
        if is_match
    ]


def _split_passages(
    text: str, is_license_file: bool, vocabulary: Set[str]
) -> Iterator[tuple[int, list[str]]]:
    def matches_vocabulary(line: str) -> bool:
        words = words_of(line)
        return 2 * sum(map(vocabulary.__contains__, words)) >= len(words)

    lines = text.split("\n")
    paragraphs = _group_consecutive_lines(lines, _WORD.search)
    comments = [comment for pattern in _COMMENTS for comment in pattern.findall(text)]
    # A multi-paragraph licence in plain text has no delimiters, so infer its boundaries from the vocabulary.
    license_blocks = _group_consecutive_lines(lines, matches_vocabulary)
    blocks = list(
        dict.fromkeys([*lines, *paragraphs, *comments, *license_blocks, text])
    )
    yield SENTENCE, [
        sentence for block in blocks for sentence in _SENTENCE.findall(block)
    ]
    yield BLOCK, blocks
    if is_license_file:
        yield TITLE, [_TITLE.match(text)[0]]
    yield HEADER, [_LEADING_COMMENTS.match(text)[0]]
    if is_license_file:
        yield WHOLE_FILE, [text]


def extract_passages(
    text: str, is_license_file: bool, vocabulary: Set[str]
) -> list[tuple[str, int]]:
    """Return each distinct passage with its widest passage type.

    Blocks are lines, paragraphs, comments and docstrings at any position, the full text, and runs of lines with at
    least half of their words in ``vocabulary``, which may span blank lines. Each block is also split into sentences.
    """
    widths = {
        passage: width
        for width, passages in _split_passages(text, is_license_file, vocabulary)
        for passage in passages
    }
    return [(passage, width) for passage, width in widths.items() if passage.strip()]
