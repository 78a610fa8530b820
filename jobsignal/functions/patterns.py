"""Rewrite rule patterns from Python's ``re`` dialect to Spark's Java regex.

Rules are maintained in Python's dialect, where ``\\b``, ``\\s``, ``\\d`` and
ignore-case are Unicode-aware.  Java's engine differs on all four, so each
construct is replaced by an explicit equivalent:

* word character: a Unicode letter, digit or underscore, ``[\\p{L}\\p{N}_]``;
  ``\\b`` becomes the boundary between such a character and anything else;
* ``\\s``: ASCII whitespace, the separators U+001C..U+001F, U+0085 and every
  Unicode space separator (so U+00A0 counts, as in Python);
* ``\\d``: any Unicode decimal digit;
* ignore-case: ``(?iu)``, Unicode-aware case folding.

The result runs inside Spark's native ``rlike``/``regexp`` expressions, so the
text rules stay in whole-stage generated code instead of a Python UDF.
"""

from __future__ import annotations

import re
import string
import unicodedata

WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
WORD_BOUNDARY = rf"(?:(?<=[{WORD_CLASS}])(?![{WORD_CLASS}])|(?<![{WORD_CLASS}])(?=[{WORD_CLASS}]))"


_WORD_CHAR = re.compile(r"\w")


def _boundary(pattern: str, i: int) -> str:
    """``\\b`` at index ``i``: a one-sided test when a neighbour is known.

    Before a literal word character the boundary only needs a non-word
    character (or the start) behind; after one, a non-word character (or the
    end) ahead.  Both are much cheaper than the general two-sided form.
    """
    after = pattern[i + 2 : i + 3]
    before = pattern[i - 1 : i] if i > 0 and pattern[i - 2 : i - 1] != "\\" else ""
    if after and _WORD_CHAR.match(after):
        return f"(?<![{WORD_CLASS}])"
    if before and _WORD_CHAR.match(before):
        return f"(?![{WORD_CLASS}])"
    return WORD_BOUNDARY


def to_java(pattern: str, ignore_case: bool = False) -> str:
    """Translate one Python-dialect pattern to the equivalent Java pattern."""
    out: list[str] = []
    i = 0
    in_class = False
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            nxt = pattern[i + 1]
            if nxt == "b" and not in_class:
                out.append(_boundary(pattern, i))
            elif nxt == "s":
                out.append(SPACE_CLASS if in_class else f"[{SPACE_CLASS}]")
            elif nxt == "d":
                out.append(r"\p{Nd}")
            else:
                out.append(ch + nxt)
            i += 2
            continue
        if in_class:
            if ch == "]":
                in_class = False
            elif ch == "-" and pattern[i + 1 : i + 2] == "]":
                out.append("\\-")
                i += 1
                continue
            out.append(ch)
            i += 1
            continue
        if ch == "[":
            in_class = True
            out.append(ch)
            i += 1
            continue
        if ch == "(" and pattern.startswith("(?i", i):
            j = i + 3
            if pattern[j : j + 1] in (":", ")"):
                out.append("(?iu" + pattern[j])
                i = j + 1
                continue
        out.append(ch)
        i += 1
    body = "".join(out)
    return f"(?iu){body}" if ignore_case else body


def to_java_lowered(pattern: str) -> str | None:
    """Case-sensitive Java pattern for a lower-case, ignore-case ``pattern``
    to run on lower-cased text, with its literal prefix moved first.

    ``\\bpython\\b`` becomes ``python(?<![W]python)(?![W])``: a pattern that
    starts with a literal lets Java skip through the text with Boyer-Moore
    instead of testing a lookbehind at every position.  Returns None when
    the pattern has upper-case letters or no word-character prefix of two or
    more characters after a leading ``\\b``.
    """
    if pattern != pattern.lower() or not pattern.startswith(r"\b"):
        return None
    lit = required_literal(pattern)
    if len(lit) < 2 or not _WORD_CHAR.match(lit[0]):
        return None
    # Length of the literal in the source pattern, escapes included.
    i, taken = 2, 0
    while taken < len(lit):
        i += 2 if pattern[i] == "\\" else 1
        taken += 1
    rest = to_java(pattern[i:]) if i < len(pattern) else ""
    if rest.startswith(WORD_BOUNDARY) and _WORD_CHAR.match(lit[-1]):
        rest = f"(?![{WORD_CLASS}])" + rest[len(WORD_BOUNDARY):]
    quoted = re.sub(r"([.+#\-/&])", r"\\\1", lit)
    return f"{quoted}(?<![{WORD_CLASS}]{quoted}){rest}"


def alternation(patterns: list[str] | tuple[str, ...], ignore_case: bool) -> str:
    """One Java pattern that matches where any of ``patterns`` matches."""
    parts = [to_java(p) for p in patterns]
    body = parts[0] if len(parts) == 1 else "(?:" + "|".join(parts) + ")"
    return f"(?iu){body}" if ignore_case else body


_META = set("()[]{}?*+|^$.\\")


def required_literal(pattern: str) -> str:
    """Leading literal text that every match of ``pattern`` must contain.

    Used as a cheap ``contains`` prefilter before the regex: scanning a long
    description for a fixed string is far cheaper than running a regex with
    lookarounds.  Returns '' when the pattern has no usable literal prefix.
    """
    i = 0
    if pattern.startswith(r"\b"):
        i = 2
    lit: list[str] = []
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n and pattern[i + 1] in ".+#-/&":
            piece, step = pattern[i + 1], 2
        elif ch not in _META:
            piece, step = ch, 1
        else:
            break
        if pattern[i + step : i + step + 1] in ("?", "*"):
            break
        if pattern[i + step : i + step + 1] == "{":
            break
        lit.append(piece)
        i += step
    return "".join(lit)


def _fold_to_ascii_letters() -> tuple[str, str]:
    """Characters that Unicode case folding equates with an ASCII letter.

    Java's ``(?iu)`` and Python's ignore-case both let, for example, U+017F
    (long s) match ``s`` and U+212A (Kelvin sign) match ``k``.  A lower-cased
    prefilter must map those characters too, or it would reject text the
    regex accepts.  The table is derived from the Unicode database.
    """
    src, dst = [], []
    ascii_lower = set(string.ascii_lowercase)
    for cp in range(0x80, 0x10000):
        c = chr(cp)
        if unicodedata.category(c) not in ("Lu", "Ll", "Lt"):
            continue
        up, low = c.upper(), c.lower()
        target = None
        if len(low) == 1 and low in ascii_lower:
            target = low
        elif len(up) == 1 and up.lower() in ascii_lower:
            target = up.lower()
        elif low[:1] in ascii_lower and all(unicodedata.category(x) == "Mn" for x in low[1:]) and len(low) > 1:
            target = low[0]
        if target:
            src.append(c)
            dst.append(target)
    return "".join(src), "".join(dst)


FOLD_SOURCE, FOLD_TARGET = _fold_to_ascii_letters()
