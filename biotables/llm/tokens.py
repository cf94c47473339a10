"""Token ids from public tokenizer files, one lookup per word.

The tokenizers cut a text into pieces before they merge bytes, and no piece
crosses a point where a word begins.  So a text is cut there, every distinct
word is encoded once by the tokenizers library, and the ids of a text are the
joined ids of its words.  That gives the library's own ids several times faster.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from itertools import chain

from tokenizers import Tokenizer

# Words remembered in one worker, and characters encoded at a time: both bound its memory.
MAX_WORDS = 600_000
SEGMENT = 1 << 19

# Latin letters with marks (no sign among them), and ASCII marks but the apostrophe.
LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+"
MARKS = r"[!-&(-/:-@\[-`{-~]+"
# Plain words: letters, then marks; the tokenizers cut them between the two.
PLAIN = re.compile(f" ?{LETTERS}(?:{MARKS})?(?:\n{LETTERS}(?:{MARKS})?)*")
STEM = re.compile(f" ?{LETTERS}")
PART = re.compile(f" ?{LETTERS}|{MARKS}|\n")
MARK_CHARACTERS = "".join(c for c in map(chr, range(33, 127)) if re.fullmatch(MARKS, c))
ASCII_SPACE = re.compile(r"[\x09-\x0d ]+")
SEPARATORS = re.compile(r"[\x1c-\x1f]")

# A byte-level tokenizer joins a single space to the word behind it.  White
# space of any kind behind the space belongs to the same run and is not cut.
SPACE_BEFORE_WORD = re.compile(r" (?=[^\s\x1c-\x1f\x85])")

SPACE_BEFORE_SPACE = re.compile(r" (?:[\s\x1c-\x1f\x85]|\Z)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _segments(text: str) -> Iterator[str]:
    """Cut a very long text before a space that begins a word."""
    start = 0
    while len(text) - start > SEGMENT:
        cut = SPACE_BEFORE_WORD.search(text, start + SEGMENT)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _byte_letters() -> dict[int, str]:
    """How byte-level tokenizers spell Latin-1 characters: a letter for each UTF-8 byte.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    letter = {b: chr(b if b in shown else 256 + hidden.index(b)) for b in range(256)}
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(256)}


class Known(dict):
    """Remembered results of a function of one text; forgets all when full."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, text: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[text] = self.function(text)
        return value


class WordEncoder:
    """Encode texts to arrays of token ids with a tokenizer definition (JSON)."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        # Byte-level tokenizers keep white space; the others drop it and case.
        self.keeps_space = bool(self._whole(" "))
        self.spelling = _byte_letters()
        self.words = Known(self._word)
        self.spaced = Known(self._spaced)  # words behind a single space
        self.packers = [struct.Struct(f"<{n}I") for n in range(64)]

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merged(self, part: str) -> bytes:
        """Ids of letters or marks alone, which the tokenizers never cut further."""
        spelled = part if self.keeps_space else part.lower()
        spelled = spelled.replace(" ", self.spelling[32]) if spelled.isascii() else spelled.translate(self.spelling)
        ids = [t.id for t in self.merge(spelled)]
        return self.packers[len(ids)].pack(*ids) if len(ids) < 64 else struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if STEM.fullmatch(word):
            return self._merged(word)
        stem = word.rstrip(MARK_CHARACTERS)
        if stem != word and STEM.fullmatch(stem):
            return self.words[stem] + self.words[word[len(stem) :]]
        if PLAIN.fullmatch(word):
            return b"".join(map(self.words.__getitem__, PART.findall(word)))
        return self._whole(word)

    def _spaced(self, word: str) -> bytes:
        stem = word.rstrip(MARK_CHARACTERS)
        if not STEM.fullmatch(stem):
            return self._word(" " + word)
        return self._merged(" " + word) if stem == word else self.spaced[stem] + self.words[word[len(stem) :]]

    def _pieces(self, segment: str) -> Iterator[bytes]:
        if not self.keeps_space:
            words = ASCII_SPACE.split(segment) if SEPARATORS.search(segment) else segment.split()
            return map(self.words.__getitem__, words)
        cut = SPACE_BEFORE_WORD if SPACE_BEFORE_SPACE.search(segment) else None
        first, *rest = cut.split(segment) if cut else segment.split(" ")
        return chain((self.words[first],), map(self.spaced.__getitem__, rest))

    def ids(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(chain.from_iterable(map(self._pieces, _segments(text))))


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(definition: str) -> Callable[[str], bytes]:
    """The encoder of a definition, kept for later tasks of the same worker."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key].ids


def read_definition(path: str) -> str:
    """Text of a tokenizer file, read on the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
