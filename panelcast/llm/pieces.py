"""Text pieces that a byte-level tokenizer encodes independently of each other.

The tokenizers read here split text into words before merging bytes, and a
space after a character that is not white space always starts a new word.
Cutting there never changes a token, so a piece is counted or encoded once and
remembered: natural text repeats its pieces heavily.
"""

from __future__ import annotations

import re

# A space that follows other white space belongs to a run the tokenizer treats as a whole.
_SPACE_RUN = re.compile(r"\s ")
_CUTS = re.compile(r"(?<=\S)(?= )")


def pieces(text: str) -> tuple[str, list[str]]:
    """The first piece of ``text`` and the others, each without its leading space."""
    if _SPACE_RUN.search(text):
        first, *rest = _CUTS.split(text)
        return first, [piece[1:] for piece in rest]
    first, *rest = text.split(" ")
    return first, rest


def first_cut(text: str) -> int:
    """Offset of the first place where ``text`` may be cut, or -1."""
    found = _CUTS.search(text)
    return found.start() if found else -1


def last_cut(text: str) -> int:
    """Offset of the last place where ``text`` may be cut, or -1."""
    at = len(text)
    while (at := text.rfind(" ", 1, at)) > 0:
        if not text[at - 1].isspace():
            return at
    return -1


class Memo(dict):
    """Results of ``compute`` by key, forgotten together once ``limit`` keys are held."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        self[key] = value = self.compute(key)
        return value
