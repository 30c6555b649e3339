"""A unigram model over a public SentencePiece vocabulary.

A text's best segmentation has the highest sum of its pieces' log-probabilities.
Vocabularies trained as BPE carry merge ranks instead; theirs follow from the
ranks by Zipf's law, so nothing is trained here.  White space is part of the
pieces: a space is written as U+2581, and a text gets one in front.
"""

from __future__ import annotations

import functools
import os
import re
from pathlib import Path

import numpy as np
import sentencepiece as spm

from jornada.llm import words as W

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_PUNCTUATION = ".,!?;:*$%&#|"
#: Texts are cut at these places, so no piece may reach over them.
_SPANS = re.compile(rf"[^{SPACE}]{SPACE}|.\n|\n.|[A-Za-z][{_PUNCTUATION}]", re.S)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(_PUNCTUATION.encode())] = True


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None) -> bytes:
    """The model file; it is small and fixed, and tasks get it with their code."""
    return Path(path or default_model()).read_bytes()


def zipf_scores(n: int) -> np.ndarray:
    """Log-probabilities of ``n`` pieces by rank."""
    weight = 1 / (np.arange(n) + 2.7)
    return np.log(weight / weight.sum())


class Unigram:
    """Pieces with scores; the best segmentation of words that share prefixes."""

    def __init__(self, model: bytes):
        m = spm.SentencePieceProcessor(model_proto=model)
        n = m.get_piece_size()
        ids = [i for i in range(n) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]
        scores = np.array([m.get_score(i) for i in ids])
        if len(scores) > 1 and (np.diff(scores) == -1).mean() > 0.9:  # merge ranks
            scores = zipf_scores(len(ids))
        self.text = [m.id_to_piece(i) for i in range(n)]
        self.pieces = {self.text[i]: (float(s), i) for i, s in zip(ids, scores, strict=True)}
        self.bytes = {int(self.text[i][3:5], 16): i for i in range(n) if m.is_byte(i)}
        self.unknown = float(scores.min()) - _UNKNOWN_PENALTY
        self.unknown_id = m.unk_id()
        self.longest = max(map(len, self.pieces))
        for piece in self.pieces:
            if _SPANS.search(piece):
                raise ValueError(f"piece {piece!r} spans words; such vocabularies are not supported")
        # All ends of pieces: a run of characters that is none of them ends no piece, nor does a longer one.
        self.ends = {piece[i:]: None for piece in self.pieces for i in range(len(piece))} | self.pieces

    def forward(self, text: str, start: int, best: list[float], back: list[int]) -> None:
        """Extends the best scores of the prefixes of ``text`` beyond ``start`` characters.

        ``best[i]`` is the score of ``text[:i]``, ``back[i]`` its last piece's length.
        """
        ends, unknown = self.ends, self.unknown
        for end in range(start + 1, len(text) + 1):
            top, length = best[end - 1] + unknown, 0
            for i in range(end - 1, -1, -1):
                piece = text[i:end]
                if piece not in ends:
                    break
                if (found := ends[piece]) and best[i] + found[0] >= top:
                    top, length = best[i] + found[0], end - i
            best.append(top)
            back.append(length)

    def path(self, text: str, back: list[int], end: int | None = None, start: int = 0) -> list[int]:
        """Ids of the best segmentation; characters without a piece become their bytes."""
        ids, end = [], len(text) if end is None else end
        while end > start:
            if back[end]:
                ids.append(self.pieces[text[end - back[end] : end]][1])
                end -= back[end]
            else:
                ids += [self.bytes.get(b, self.unknown_id) for b in reversed(text[end - 1].encode())]
                end -= 1
        return ids[::-1]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's begin.

        In sorted order the words are the leaves of a trie met depth first, so
        the scores of a prefix are computed once, for the first word that has it.
        """
        texts = [x.decode("utf-8", "replace").replace(" ", SPACE) for x in words]
        found: list[list[int]] = [[]] * len(texts)
        last, best, back = "", [0.0], [0]
        for i in sorted(range(len(texts)), key=texts.__getitem__):
            text = texts[i]
            shared, most = 0, min(len(last), len(text))
            while shared < most and last[shared] == text[shared]:
                shared += 1
            del best[shared + 1 :], back[shared + 1 :]
            self.forward(text, shared, best, back)
            found[i], last = self.path(text, back), text
        first = np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64)))
        return np.array([i for x in found for i in x], "<u4"), first


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, each with the spaces before it, and where each text's first is.

    No piece reaches over these bounds.  A line break stands alone, and so do marks after a word.
    """
    space, line = data == 0x20, data == 0x0A
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1] | (_MARK[data[1:]] & _LETTER[data[:-1]])
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    return starts, np.searchsorted(starts, offsets)


@functools.lru_cache(maxsize=1)
def unigram(model: bytes) -> Unigram:
    return Unigram(model)


@functools.lru_cache(maxsize=1)
def known_words(model: bytes) -> W.Memo:
    """Ids of words, kept from task to task of a Python worker."""
    return W.Memo(unigram(model).encode_words)
