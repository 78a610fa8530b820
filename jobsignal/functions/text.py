"""Column functions for posting text: HTML stripping, entity decoding and the
text that the skill and label rules search.

All of it is native Spark expressions, so no text leaves the JVM.
"""

from __future__ import annotations

import html
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsignal.vocabulary import DEFAULT_VOCABULARY

INVISIBLE_CHARS = DEFAULT_VOCABULARY.invisible_chars

# A markup tag: '<', at least one character that is not '>', then '>'.
TAG_PATTERN = r"<[^>]+>"


def strip_html(col: Column | str) -> Column:
    """Replace every tag span with one space, then trim U+0020 at both ends.

    Script and style bodies are kept, inner whitespace is not collapsed, and a
    bare ``a < b and c > d`` loses the span between the brackets.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, TAG_PATTERN, " "))


# Named references, those of everyday texts first: a lookup goes through them in order.
NAMED = {k: html5[k] for k in sorted(html5, key=lambda k: (k.rstrip(";") not in name2codepoint, len(k)))}
WITHOUT_SEMICOLON = "|".join(sorted((k for k in html5 if not k.endswith(";")), key=len, reverse=True))
# Numbers of controls and noncharacters that stand for another character or for none.
REPLACED = {
    str(n): html.unescape(f"&#{n};")
    for n in (*range(0xA0), *range(0xFDD0, 0xFDF0), *(plane << 16 | low for plane in range(17) for low in (0xFFFE, 0xFFFF)))
    if html.unescape(f"&#{n};") != chr(n)
}


def _lookup(table: dict[str, str], key: Column) -> Column:
    # One literal instead of thousands; no entry has these two control characters.
    entries = "\x01".join(f"{k}\x02{v}" for k, v in table.items())
    return F.try_element_at(F.str_to_map(F.lit(entries), F.lit("\x01"), F.lit("\x02")), key)


def _numbered_character(reference: Column) -> Column:
    """The character of ``#38;``, ``#x26`` and the like."""
    digits = F.regexp_extract(reference, "^#[xX]?0*([0-9a-fA-F]*)", 1)
    value = F.when(reference.rlike("^#[xX]"), F.conv(digits, 16, 10)).otherwise(F.conv(digits, 10, 10))
    code = F.when(digits == "", 0).when(F.length(digits) > 8, 0x110000).otherwise(value.cast("long"))
    # The byte order mark in front keeps one that is meant as a character.
    character = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0"))), "UTF-32")
    outside = code.between(0xD800, 0xDFFF) | (code > 0x10FFFF)
    return F.when(outside, "\ufffd").otherwise(F.coalesce(_lookup(REPLACED, code.cast("string")), character))


def _decode_start(part: Column) -> Column:
    """The text after an ampersand, with the reference at its start decoded."""

    def replaced(reference: Column, character: Column) -> Column:
        return F.concat(character, F.substr(part, F.length(reference) + 1))

    number = F.regexp_extract(part, "^#([0-9]+|[xX][0-9a-fA-F]+);?", 0)
    start = F.substring(part, 1, max(map(len, NAMED)))
    name, short = F.regexp_extract(start, "^[A-Za-z0-9]+;", 0), F.regexp_extract(start, f"^({WITHOUT_SEMICOLON})", 0)
    named = F.coalesce(replaced(name, _lookup(NAMED, name)), replaced(short, _lookup(NAMED, short)), F.concat(F.lit("&"), part))
    return F.when(number != "", replaced(number, _numbered_character(number))).otherwise(named)


def decode_entities(col: Column) -> Column:
    """Decode HTML character references once, as :func:`html.unescape` does; null stays null."""
    parts = F.transform(F.split(col, "&"), lambda part, k: F.when(k == 0, part).otherwise(_decode_start(part)))
    return F.array_join(parts, "")


def clean_description(col: Column | str) -> Column:
    """Tags stripped first, then entities decoded: ``&lt;b&gt;`` survives as ``<b>``."""
    return decode_entities(strip_html(col))


def strip_invisible(col: Column, chars: str = INVISIBLE_CHARS) -> Column:
    """Delete soft hyphens and zero-width characters that split words."""
    return F.translate(col, chars, "")


def join_tags(tags: Column) -> Column:
    """Non-null tag elements joined by single spaces; null tags stay null."""
    return F.array_join(tags, " ")


def matching_text(title: Column, description_clean: Column, tags: Column, chars: str = INVISIBLE_CHARS) -> Column:
    """Title, cleaned description and tags joined by spaces, nulls skipped.

    Never null: a posting with all parts null gives ''.
    """
    return strip_invisible(F.concat_ws(" ", title, description_clean, join_tags(tags)), chars)


def rule_text(col: Column, chars: str = INVISIBLE_CHARS) -> Column:
    """Title or joined tags as the label rules see them: never null, no invisibles."""
    return strip_invisible(F.coalesce(col, F.lit("")), chars)


def normalized_key(col: Column, chars: str = INVISIBLE_CHARS) -> Column:
    """Comparison key for names and titles: invisibles removed, runs of
    whitespace collapsed to one space, trimmed and lower-cased."""
    squeezed = F.regexp_replace(strip_invisible(col, chars), r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))
