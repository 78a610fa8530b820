"""The probability of a word over all its segmentations into known pieces."""

from __future__ import annotations

import math
import os

import sentencepiece

BEGIN = "▁"  # begins the first piece of each word
LN10 = math.log(10)


BYTES = [f"<0x{b:02X}>" for b in range(256)]


def vocabulary(model: bytes) -> list[str | None]:
    """The pieces by their id; None for those that stand for no text, such as the end of a text."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [None if pieces.is_control(k) or pieces.is_unknown(k) else pieces.id_to_piece(k) for k in range(pieces.get_piece_size())]


def vocabulary_file(path: str | None = None) -> bytes:
    """A sentencepiece vocabulary with pieces for all bytes, to be sent to the executors.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class WordLattice:
    """``scores`` has the natural logarithm of each piece's probability.

    Pieces such as ``<0x41>`` write one byte; they never match that text itself.
    """

    def __init__(self, scores: dict[str, float]):
        texts = {p: score for p, score in scores.items() if p not in BYTES}
        self.scores = dict.fromkeys((p[:k] for p in texts for k in range(1, len(p))), None) | texts
        self.bytes = [scores[b] for b in BYTES]

    def log10_probability(self, word: str) -> float:
        """The sum over all ways to write ``word`` as pieces, by forward recursion."""
        text, scores = BEGIN + word, self.scores
        paths: list[list[float]] = [[] for _ in range(len(text) + 1)]
        paths[0].append(0.0)
        for start in range(len(text)):
            ways = paths[start]
            top = max(ways)
            here = top if len(ways) == 1 else top + math.log(sum([math.exp(w - top) for w in ways]))
            paths[start + 1].append(here + sum([self.bytes[b] for b in text[start].encode()]))
            for end in range(start + 1, len(text) + 1):
                score = scores.get(text[start:end], 0.0)
                if score == 0.0:  # no piece begins like this
                    break
                if score is not None:
                    paths[end].append(here + score)
        ways = paths[-1]
        top = max(ways)
        return (top + math.log(sum([math.exp(w - top) for w in ways]))) / LN10
