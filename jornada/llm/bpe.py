"""Token ids of single words under a lower-casing BPE vocabulary with word ends.

Such a tokenizer never joins text across white space, so a text's ids are its
words' ids in a row, and each different word is encoded once.
"""

from __future__ import annotations

import functools
import json
import os
import re
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from jornada.llm.words import Memo

#: Words that are one run of Latin letters, then perhaps one of punctuation.
#: They need no Unicode normalisation, and each run is one unit of merging.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?|*$&%#]*)")
_END = "\x00"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_vocabulary(path: str | None) -> str:
    """The vocabulary file's text; it is small and fixed, and tasks get it with their code."""
    return Path(path or default_vocabulary()).read_text(encoding="utf-8")


def _letters_to_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable letter."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Ids of words; plain words, nearly all, are merged in bulk by tiktoken.

    That is ten times faster than the tokenizer, which takes every other word.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        letters, ranks = _letters_to_bytes(), {}
        for piece, i in json.loads(vocabulary)["model"]["vocab"].items():
            body, ends = (piece[:-4], _END.encode()) if piece.endswith("</w>") else (piece, b"")
            if all(x in letters for x in body):
                ranks[bytes(letters[x] for x in body) + ends] = i
        self.merger = tiktoken.Encoding("words", pat_str=rf"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})
        self.is_end = np.zeros(max(ranks.values()) + 1, bool)
        self.is_end[[i for piece, i in ranks.items() if piece.endswith(_END.encode()) and len(piece) > 1]] = True

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's begin."""
        parts, count, other = [], np.zeros(len(words), np.int64), []
        for i, word in enumerate(b"\n".join(words).decode("utf-8", "replace").lower().split("\n")[: len(words)]):
            if m := _PLAIN.fullmatch(word):
                if m[2]:
                    parts += m[1], m[2]
                    count[i] = 2
                else:
                    parts.append(word)
                    count[i] = 1
            else:
                other.append(i)
        ids = np.array(self.merger.encode_ordinary(_END.join(parts) + _END) if parts else [], "<u4")
        ends = np.concatenate(([0], np.flatnonzero(self.is_end[ids]) + 1))
        first = ends[np.concatenate(([0], np.cumsum(count)))]
        if other:
            found = self.tokenizer.encode_batch_fast([words[i].decode("utf-8", "replace") for i in other], add_special_tokens=False)
            found = [np.array(x.ids, "<u4") for x in found]
            length = np.diff(first)
            length[other] = [len(x) for x in found]
            ids = np.insert(ids, np.repeat(first[other], length[other]), np.concatenate(found))
            first = np.concatenate(([0], np.cumsum(length)))
        return ids, first


@functools.lru_cache(maxsize=1)
def known_words(vocabulary: str) -> Memo:
    """Ids of words, kept from task to task of a Python worker."""
    return Memo(WordEncoder(vocabulary).encode)
