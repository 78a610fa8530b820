"""Counts that quality rules look at, for one text."""

from __future__ import annotations

from collections import Counter

import numpy as np

WHITE = [0x20, *range(0x09, 0x0E)]
SYMBOLS = list(b"#*$%&|<>")
UPPER = list(range(65, 91))
MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
WINDOW = 5


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur twice or more in the text."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def rule_statistics(text: str) -> tuple[list[int], list[float]]:
    """Counts and the shares made of them.

    The counts are words, characters in words, symbols, repeated lines and
    repeated words.  Words are runs of characters other than the six ASCII
    white spaces; a line is repeated if it has a word and equals an earlier
    one.  The shares, which do not depend on the length, are characters per
    word, then symbols, capitals and marks per character, repeated lines per
    line, and repeated words per word.
    """
    data = text.encode()
    words = data.split()  # splits bytes at exactly these white spaces
    lines = Counter(line for line in data.split(b"\n") if line and not line.isspace())
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = len(data) - int(seen[WHITE].sum() + seen[0x80:0xC0].sum())  # without continuation bytes
    symbols, duplicates, repeats = int(seen[SYMBOLS].sum()), lines.total() - len(lines), repeated_words(words)
    n, c = max(1, len(words)), max(1, chars)
    shares = [chars / n, symbols / c, seen[UPPER].sum() / c, seen[MARKS].sum() / c, duplicates / max(1, lines.total()), repeats / n]
    return [len(words), chars, symbols, duplicates, repeats], shares
