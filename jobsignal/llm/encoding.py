"""Token ids of whole texts, with a bounded store of units seen before."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
from tokenizers import Tokenizer

IDS = np.dtype("<u4")
# Characters that byte-level split patterns take for white space.
SPACES = r"\t-\r \x85\xa0  -     　"
# No token spans two units: a unit is a run of other characters with at most
# one space before it, or white space.
UNITS = re.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# How byte-level tokenizers of this family split a unit further.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+")


def tokenizer_spec(path: str | None = None) -> str:
    """The definition of a byte-level tokenizer, to be sent to the executors.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary:
    its own if that can be printed, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


ENTRY_BYTES = 150  # what a unit takes beside its characters and ids


class UnitIds(dict):
    """The ids of a unit; the tokenizer's model gives them at first sight.

    Remembers units of up to ``room`` bytes in all.  Text repeats its words, so
    most are looked up.  Added tokens, which the model does not know, are units
    from the start; ``added`` finds them.  ``whole_texts`` tells that the
    tokenizer prepares or splits texts in another way than SPLIT, so that only
    its own ``encode`` gives the right ids.
    """

    def __init__(self, spec: str, room: int = 200_000_000):
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        tokens = self.tokenizer.get_added_tokens_decoder()
        self.update((token.content, np.array([k], dtype=IDS).tobytes()) for k, token in tokens.items())
        # The longest first, since one may begin with another.
        self.added = re.compile("|".join(map(re.escape, sorted(self, key=len, reverse=True))) or "(?!)")
        # Whether what stands around an added token decides where it matches.
        self.added_look_around = any(t.lstrip or t.rstrip or t.single_word for t in tokens.values())
        self.characters = byte_characters()
        self.room = room
        given = json.loads(spec)
        split = {k: v for k, v in (given["pre_tokenizer"] or {}).items() if k != "trim_offsets"}
        known = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.whole_texts = given["normalizer"] is not None or split != known or given["model"]["type"] != "BPE"

    def __missing__(self, unit: str) -> bytes:
        shown = (part.encode().decode("latin-1").translate(self.characters) for part in SPLIT.findall(unit))
        ids = np.array([token.id for part in shown for token in self.model.tokenize(part)], dtype=IDS).tobytes()
        size = ENTRY_BYTES + 2 * len(unit) + len(ids)
        if size <= self.room:
            self.room -= size
            self[unit] = ids
        return ids


@lru_cache(maxsize=1)
def unit_ids(spec: str) -> UnitIds:
    """One store for each Python worker."""
    return UnitIds(spec)


def encode(text: str, units: UnitIds) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers.

    As in the tokenizer's own ``encode``, the string of an added token, such as
    an end-of-text mark, becomes that token; none are put around the text.
    """
    if units.whole_texts:
        return np.array(units.tokenizer.encode(text, add_special_tokens=False).ids, dtype=IDS).tobytes()
    ids, start = [], 0
    for token in units.added.finditer(text):
        if units.added_look_around:
            return np.array(units.tokenizer.encode(text, add_special_tokens=False).ids, dtype=IDS).tobytes()
        ids += map(units.__getitem__, UNITS.findall(text, start, token.start()))
        ids.append(units[token[0]])
        start = token.end()
    ids += map(units.__getitem__, UNITS.findall(text, start))
    return b"".join(ids)
