"""Words of letters in whole batches of texts, as numpy arrays of code points."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from viewstream.llm.shingles import mixed, powers

# Code points that are handled at a time; a longer text is handled whole.
PIECE = 1 << 21


@lru_cache(maxsize=1)
def lower_letters() -> np.ndarray:
    """The lower-case form of each letter or mark, and 0 for all other code points."""
    out = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if unicodedata.category(chr(c))[0] in "LM":
            low = chr(c).lower()
            out[c] = ord(low) if len(low) == 1 else c
    return out


@lru_cache(maxsize=1)
def marks() -> np.ndarray:
    """Which code points are combining marks. They extend a word, but make none on their own, as behind an emoji."""
    return np.array([unicodedata.category(chr(c))[0] == "M" for c in range(0x110000)])


class Words:
    """The words of some texts: ``codes`` with 0 between words, and begin, end and text of each word."""

    def __init__(self, texts: list[str]):
        self.texts = len(texts)
        joined = "\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass")
        written = np.frombuffer(joined, np.uint32)
        self.codes = lower_letters()[written]
        self.starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        inside = np.concatenate([[False], self.codes > 0, [False]])
        change = np.flatnonzero(inside[1:] != inside[:-1])
        letters = np.append(0, np.cumsum((self.codes > 0) & ~marks()[written]))
        change = change.reshape(-1, 2)
        self.begin, self.end = change[letters[change[:, 1]] > letters[change[:, 0]]].T
        self.text = np.searchsorted(self.starts, self.begin, "right") - 1

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``longest`` letters."""
        up, down = powers(1 << max(21, len(self.codes).bit_length()))
        total = np.append(np.uint64(0), np.cumsum(self.codes * up[:len(self.codes)], dtype=np.uint64))
        end = self.end if longest is None else np.minimum(self.end, self.begin + longest)
        return mixed((total[end] - total[self.begin]) * down[self.begin])


def pieces(texts: list[str | None]) -> Iterator[list[str]]:
    """Runs of texts of about ``PIECE`` code points; null texts are empty."""
    own: list[str] = []
    size = 0
    for text in (t or "" for t in texts):
        if own and size + len(text) > PIECE:
            yield own
            own, size = [], 0
        own.append(text)
        size += len(text)
    if own:
        yield own
