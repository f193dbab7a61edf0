"""Token ids of whole texts, encoding each distinct word once.

Public tokenizers split a text before they merge characters, and a single
space between two visible characters is always such a split. So a text may be
encoded word by word, and each word's ids remembered: natural text repeats its
words. The result equals encoding the whole text at once.

The memory of words is bounded (``LIMIT`` entries in each Python worker): when
half full it starts anew, and only words that occur again are taken over.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

LIMIT = 600_000
#: New words that are encoded in one call, with line feeds between them.
TOGETHER = 64
_RUN = re.compile(r"\s\s")
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a file of the ``tokenizers`` library, without adding special
    tokens; where a text itself holds the string of one, it gets that token's id."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or r"(?!)")
        self._space = " " if self._encode([" a"]) != self._encode(["a"]) else ""
        self._marks = dict(zip(",.", self._encode([",", "."])))
        feed = self._tokenizer.encode("\n", add_special_tokens=False).ids
        # Tokenizers that drop white space leave nothing to tell words apart by.
        self._feed = feed[0] if len(feed) == 1 and self._space else None
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word as it stands after a space. Visible words are
        encoded many at a time: a line feed is a token of its own between them, but not
        next to a special token."""
        joined = [word for word in words if word and word.isprintable() and not self._special.search(word)] if self._feed is not None else []
        alone = list(words.difference(joined))
        found = dict(zip(alone, self._encode([self._space + word for word in alone])))
        groups = [joined[i : i + TOGETHER] for i in range(0, len(joined), TOGETHER)]
        texts = [self._space + f"\n{self._space}".join(group) for group in groups]
        for group, encoded in zip(groups, self._encode(texts)):
            ends = np.flatnonzero(np.frombuffer(encoded, np.uint32) == self._feed) * 4
            ends = [*ends.tolist(), len(encoded)]
            found.update(zip(group, (encoded[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends))))
        return found

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """For each text its ids as unsigned 32-bit integers of this machine's
        byte order (little-endian on all that Spark supports in practice); none
        for null or an empty text."""
        # A run of white space is one unit to some tokenizers: don't cut it.
        split = [(_INNER_SPACE.split(t) if _RUN.search(t) else t.split(" ")) if t else [""] for t in texts]
        first = self._encode([words[0] for words in split])
        rest = [words[1:] for words in split]
        if len(self._known) > LIMIT // 2:
            self._known, self._before = {}, self._known
        new = set().union(*rest).difference(self._known)
        again = new.intersection(self._before)
        self._known.update((word, self._before[word]) for word in again)
        new -= again
        # Letters and what follows them are units of their own: "word," is "word" and ",".
        ended = {word for word in new if word[-1:] in self._marks and word[:-1].isalpha()}
        self._known.update(self._encode_words((new - ended | {word[:-1] for word in ended}).difference(self._known)))
        self._known.update((word, self._known[word[:-1]] + self._marks[word[-1]]) for word in ended)
        return [head + b"".join(map(self._known.__getitem__, words)) for head, words in zip(first, rest)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, loaded once for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return WordEncoder(path)
