"""Per-word work done once per distinct word.

Most of a corpus is a small set of words used again and again. ``WordTable`` numbers the words
a Python worker meets, so that whatever depends on a word alone (its token ids, its features)
is computed once and then gathered with numpy.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_letters

import numpy as np

#: A worker forgets its words beyond this many, or beyond this many characters.
MAX_WORDS, MAX_CHARS = 200_000, 4_000_000
#: Texts are handled together up to this many characters; a longer text goes alone.
SLICE_CHARS = 1_000_000


class WordTable(dict):
    """Word to row number; a new word gets the next number and waits in ``fresh``."""

    def __init__(self, max_words: int = MAX_WORDS, max_chars: int = MAX_CHARS):
        super().__init__()
        self.max_words, self.max_chars = max_words, max_chars
        self.fresh: list[str] = []
        self.chars = 0

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        self.fresh.append(word)
        self.chars += len(word)
        return n

    def rows(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_fresh(self) -> list[str]:
        fresh, self.fresh = self.fresh, []
        return fresh

    def full(self) -> bool:
        return len(self) > self.max_words or self.chars > self.max_chars


def slices(texts: Iterable[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... for every (start, length), one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the first ``counts[0]`` values, of the next ``counts[1]``, and so on."""
    ends = np.cumsum(counts)
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[ends] - total[ends - counts]


MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_buckets(words: list[str], size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word's character n-grams, word after word, and their counts.

    A word's edges are marked. Size 0 stands for the word as a whole.
    """
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    if size:
        counts = np.maximum(0, lengths - size + 1)
        at = gather(starts, counts)
        value = np.full(len(at), size, np.uint64)
        for k in range(size):
            value = value * MIX + codes[at + k]
    else:
        counts = np.ones(len(words), np.int64)
        place = gather(np.ones(len(words), np.int64), lengths).astype(np.uint64) * MIX
        value = np.add.reduceat((codes + place) * (place | np.uint64(1)), starts) if len(words) else codes
    value = (value ^ (value >> np.uint64(29))) * MIX
    return ((value >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), counts


#: Token ids take little room, and encoding a word again costs more than all else.
ENCODED_WORDS, ENCODED_CHARS = 500_000, 8_000_000
#: ASCII signs but the apostrophe, which splitters may keep with the letters after it.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: A sign after a digit or a Latin, Greek or Cyrillic letter. Words are fewer without the signs that follow
#: them. Letters that normalising may take apart, as it does a capital i with a dot, aren't among these.
_SIGN = re.compile(rf"[{re.escape(_SIGNS)}](?<=[0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481].)")
#: Capitals that become the same letters whether accents after them are joined before or after lower-casing.
_CAPITALS = b"ABCDEFGKLMNOPQRSUVXZ"
_LOWER = bytes.maketrans(_CAPITALS, _CAPITALS.lower())


class WordEncoder:
    """Token ids of whole texts through a ``tokenizers`` file whose splitter never joins text
    across a space, so that each space-separated chunk can be encoded once and reused. If the
    splitter parts a word from the sign after it anyway, they are chunks of their own, and if the
    normaliser lower-cases, capitals share the chunks of small letters.

    The result equals ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        # Tokens that are found in the raw text, before it is normalised and split.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts_signs = all(self._pieces(f"{x}{sign} b") == self._pieces(f"{x} {sign} b") for x in "a7éß" for sign in _SIGNS)
        normaliser = self.tokenizer.normalizer
        letters = normaliser.normalize_str(ascii_letters) if normaliser else ascii_letters
        self.lowers = letters == ascii_letters.lower()
        # Words of ASCII letters need neither normaliser nor splitter if these leave letters as they are.
        self.bare = None
        if (self.lowers or letters == ascii_letters) and self._pieces(letters) == [letters] and not any(map(str.isalpha, self.added)):
            self.bare = Tokenizer.from_file(path)
            self.bare.normalizer = self.bare.pre_tokenizer = None
        self._reset()

    def _pieces(self, text: str) -> list[str]:
        splitter = self.tokenizer.pre_tokenizer
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _plain(self, text: str) -> str:
        """A text with the same ids and fewer different words."""
        plain = text.encode().translate(_LOWER).decode() if self.lowers else text
        if any(token in text or token in plain for token in self.added):
            return text
        return _SIGN.sub(r" \g<0>", plain) if self.parts_signs else plain

    def _reset(self) -> None:
        self.table = WordTable(ENCODED_WORDS, ENCODED_CHARS)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self) -> None:
        fresh = self.table.take_fresh()
        letters = np.fromiter((self.bare is not None and w.isascii() and w.isalpha() for w in fresh), bool, len(fresh))
        known, ids, lengths = len(self.ids), [self.ids], np.zeros(len(fresh), np.int64)
        # Words of letters first, then all others.
        order = np.argsort(~letters, kind="stable")
        for at in range(0, int(letters.sum()), 10_000):
            part = order[: letters.sum()][at : at + 10_000]
            words = [fresh[i].lower() if self.lowers else fresh[i] for i in part]
            found = self.bare.encode(words, is_pretokenized=True, add_special_tokens=False)
            lengths[part] = np.bincount(np.array(found.word_ids, np.int64), minlength=len(part))
            ids.append(np.array(found.ids, np.uint32))
        for at in range(int(letters.sum()), len(fresh), 10_000):
            part = order[at : at + 10_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast([fresh[i] for i in part], add_special_tokens=False)]
            lengths[part] = np.fromiter(map(len, found), np.int64, len(found))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[part].sum())))
        starts = np.zeros(len(fresh), np.int64)
        starts[order] = known + np.cumsum(lengths[order]) - lengths[order]
        self.ids, self.lengths, self.starts = np.concatenate(ids), np.concatenate([self.lengths, lengths]), np.concatenate([self.starts, starts])

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for part in slices(texts):
            if self.table.full():
                self._reset()
            split = [self._plain(text).replace("\n", " ").split(" ") for text in part]
            rows = [self.table.rows(words) for words in split]
            self._learn()
            for r in rows:
                yield self.ids[gather(self.starts[r], self.lengths[r])]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)
