"""Token ids of whole texts from public tokenizer files, one encoding per distinct word or piece."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
from tokenizers import Tokenizer

#: A word or a part of one.
Word = bytes | str
#: Bytes that the words held by one encoder may take, about; when more turn up, it starts afresh.
MAX_BYTES = 64_000_000
#: What a held word takes beside its own bytes.
WORD_BYTES = 160


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict[Word, int]):
    """Encodes lists of words through a table of the words met so far.

    Valid for tokenizers that never merge across white space. ``encode`` gives
    the ids of one word. The table itself holds each word's place.
    """

    def __init__(self, encode: Callable[[Word], Iterable[int]]):
        super().__init__()
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.starts, self.size, self.new = array("i"), array("q", [0]), 0, []

    def __missing__(self, word: Word) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place

    def learn(self) -> None:
        """Encode the words that were looked up for the first time."""
        found = list(map(self.encode, self.new))
        self.ids.extend(chain.from_iterable(found))
        self.starts.extend(islice(accumulate(map(len, found), initial=self.starts[-1]), 1, None))
        self.size += sum(map(len, self.new)) + WORD_BYTES * len(self.new)
        self.new = []

    def __call__(self, words: list[Word]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of ids of each word."""
        if self.size > MAX_BYTES:
            self.forget()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        self.learn()
        ids, starts = np.frombuffer(self.ids, np.int32), np.frombuffer(self.starts, np.int64)
        first = starts[at]
        counts = starts[at + 1] - first
        total = counts.sum()
        index = np.arange(total) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        return (ids[index] if total else np.zeros(0, np.int32)), counts


#: Characters that lower-casing and normalising treat one by one, without context.
_SIMPLE = re.compile("[ \t-\r!-~À-ÿ]*")
#: Letters, single digits and signs of lower-cased simple text.
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t-\ra-zß-öø-ÿ0-9]+")
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Marks words that take the tokenizer's full path.
_FULL = "\0"


def _visible_bytes() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def lower_case_encoder(specification: str) -> Callable[[str], np.ndarray]:
    """Encoder of whole texts for the lower-casing BPE with word ends; ``specification`` is its JSON text.

    Texts in plain Latin letters are cut into runs of letters, digits and signs here,
    and each distinct piece is merged once. Words with other characters, and those
    that hold a special token, take the tokenizer's full path. A process keeps its
    last encoder, so later tasks know the common pieces already.
    """
    tokenizer = Tokenizer.from_str(specification)
    model = tokenizer.model
    special = [t.content.lower() for t in tokenizer.get_added_tokens_decoder().values()]
    shown = _visible_bytes()

    def encode(piece: str) -> list[int]:
        if piece.startswith(_FULL):
            return tokenizer.encode(piece[1:], add_special_tokens=False).ids
        return [token.id for token in model.tokenize(piece.encode().decode("latin-1").translate(shown))]

    def simple(text: str) -> list[str] | None:
        lowered = text.lower()
        return _PIECES.findall(lowered) if _SIMPLE.fullmatch(text) and not any(s in lowered for s in special) else None

    def pieces(text: str) -> list[str]:
        found = simple(text)
        if found is None:
            found = [p for word in _WORDS.findall(text) for p in (simple(word) or [_FULL + word])]
        return found

    known = WordIds(encode)
    return lambda text: known(pieces(text))[0]
