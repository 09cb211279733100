"""Subword ids of whole texts, with every distinct word tokenised once per task."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

from tokenizers import Tokenizer

CACHED_WORDS = 600_000
_PUNCTUATION = b".,;:!?*%$&#"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer(dict):
    """Maps white-space-separated words to their ids (little-endian unsigned 32-bit).

    Made for tokenizers that fold case, drop white space and never merge across it nor
    between letters and signs: there the ids of a text are those of its words in a row.
    The mapping is a bounded cache.  Words of small Latin letters go straight to the
    vocabulary's merges; all others take the tokenizer's full way.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.letters = _byte_letters()
        self.cached_words = cached_words
        self.size = self.tokenizer.get_vocab_size()
        self.end = self._packed([self.size - 1])  # the last id closes a text

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.cached_words:
            self.clear()
        core = word.rstrip(_PUNCTUATION)
        text = core.decode("utf-8", "replace")
        if word.isalpha() and word.islower():  # plain letters stand for themselves
            ids = self._packed([t.id for t in self.merges.tokenize(text)])
        elif text.isalpha() and max(text) < "ɐ" and text == text.lower():
            if core != word:
                ids = self[core] + self[word[len(core):]]
            else:
                ids = self._packed([t.id for t in self.merges.tokenize(core.decode("latin-1").translate(self.letters))])
        else:
            ids = self._packed(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
        self[word] = ids
        return ids

    @staticmethod
    def _packed(ids: Iterable[int]) -> bytes:
        return array("I", ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        # Names of special tokens are case-sensitive, everything else is folded anyway.
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))

    def encode_all(self, texts: Iterable) -> Iterator[bytes]:
        for text in texts:
            yield self.encode(text.as_py())
