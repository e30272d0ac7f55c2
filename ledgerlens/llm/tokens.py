"""Token ids of whole texts by the ``tokenizers`` library, with known words remembered.

Both kinds of tokenizer file used here (byte-level and word-level BPE) always end a
piece where white space follows another character.  A text can therefore be cut there
and each part encoded alone; most parts recur, so their ids come from a table.  Texts
with long runs of white space or characters that may count as such are encoded whole.
"""

from __future__ import annotations

import os
from struct import pack
from unicodedata import is_normalized

import numpy as np

MARKS = ".,;:!?#%&*$"  # each run of them after a word is a piece of its own
KNOWN_WORDS = 300_000  # words met before one Python worker forgets those not seen since the last time


def byte_symbols() -> list[str]:
    """How byte-level files write each byte: printable ones as themselves, others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (chr(256 + i) for i in range(256))
    return [chr(b) if b in shown else next(hidden) for b in range(256)]


class _Known(dict):
    """Ids by word, as little-endian unsigned 32-bit integers.

    A key stands for the word after a space, or after the line feed that it begins with.
    Words of letters only, which are one piece each, go to the library's model directly.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self._older: dict[str, bytes] = {}
        self._tokenizer, self._model = tokenizer, tokenizer.model
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._lowers = normal("A") == "a"
        self._space = tokenizer.pre_tokenizer.pre_tokenize_str(normal(" a"))[0][0][:-1]
        self._symbols = byte_symbols()
        self._newline = self.whole("\n")
        self._marks: dict[str, bytes] = {}  # runs of up to three

    def whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()

    def _letters(self, word: str, before: str) -> bytes:
        if not word.isascii():
            word = "".join([self._symbols[b] for b in word.encode()])
        ids = [t.id for t in self._model.tokenize(before + word)]
        return pack(f"<{len(ids)}I", *ids)

    def forget(self) -> None:
        """Keep only the words seen since the last call."""
        self._older = dict(self)
        self.clear()

    def __missing__(self, word: str) -> bytes:
        if (ids := self._older.get(word)) is not None:
            self[word] = ids
            return ids
        core = word.rstrip(MARKS)
        marks = word[len(core):]
        letters = core.removeprefix("\n")
        if self._lowers:
            letters = letters.lower() if letters.isascii() else letters if letters.islower() and is_normalized("NFC", letters) else ""
        if not letters.isalpha() or len(marks) > 3:
            ids = self.whole(word if word[:1] == "\n" else " " + word)
        elif marks:
            if marks not in self._marks:
                self._marks[marks] = self.whole(marks)
            ids = self[core] + self._marks[marks]
        elif word[0] == "\n":
            ids = self._newline + self._letters(letters, "")
        else:
            ids = self._letters(letters, self._space)
        self[word] = ids
        return ids


class Encoder:
    """``Encoder(path).encode(text)``: the same ids as the library gives, as bytes.

    ``plain``: special strings inside a text are encoded like any other text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = plain
        self.tokenizer = tokenizer
        self._known = _Known(tokenizer)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        flat = text.replace("\n", " ")
        if "   " in flat or flat.endswith("  ") or not flat.isprintable():
            return self._known.whole(text)
        if len(self._known) > KNOWN_WORDS:
            self._known.forget()
        first, *words = text.replace("\n", " \n").split(" ")
        return self._known.whole(first) + b"".join(map(self._known.__getitem__, words))


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder(path: str, plain: bool = False) -> Encoder:
    """This process's encoder for a tokenizer file."""
    if (path, plain) not in _encoders:
        _encoders[path, plain] = Encoder(path, plain)
    return _encoders[path, plain]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
