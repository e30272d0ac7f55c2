"""Token counts of whole texts by a finite-state transducer compiled from a byte-level BPE file.

**Transducer.**  Within one piece of text, the BPE tokens of a prefix extended by one
byte are the tokens of some shorter prefix and one new last token, and that last token
is the only one that may stand after its neighbour.  What can still happen thus
depends on a short suffix, the last token at each place where a token may yet begin,
and the counts there.  These are the states.  Each transition carries the change in
the number of tokens; states and transitions are compiled when first met.

**Chunks.**  A long text is read in chunks.  Counting starts afresh wherever white space
follows another character, so the map of a chunk from the state before it to the state
after it has a short form: the text up to the first such place, the tokens between the
first and last, and the text after the last.  Maps compose associatively and are
combined in a balanced scan.

Null and empty texts have no bytes and no tokens.  Rows are kept as they are, repeated
ones too; columns other than the identifier are not read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.tokens import KNOWN_WORDS, byte_symbols
from ledgerlens.llm.words import text_bytes

CHUNK_CHARS = 1 << 16
MAX_TRANSITIONS = 1_500_000  # compiled transitions kept by one Python worker

# How byte-level BPE splits a text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Transducer:
    """Reads the bytes of a piece and adds up the token counts of its transitions."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        code = {c: b for b, c in enumerate(byte_symbols())}
        raw = lambda s: bytes(code[c] for c in s)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
        self._rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self._tokens = {a + b for a, b in self._rank} | {bytes([b]) for b in range(256)}
        self._prefixes = {t[:i] for t in self._tokens for i in range(1, len(t))}
        self._stands: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = (b"", ((0, b"", 0),))
        self._states, self._number, self._next = [start], {start: 0}, {}

    def merged(self, piece: bytes) -> list[bytes]:
        """The tokens of a short piece by applying merges in order of rank."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self._rank.get(p, len(self._rank)) for p in zip(parts, parts[1:])]
            i = ranks.index(min(ranks))
            if ranks[i] == len(self._rank):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        if not left:
            return self.merged(right) == [right]
        if (left, right) not in self._stands:
            self._stands[left, right] = self.merged(left + right) == [left, right]
        return self._stands[left, right]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        suffix, places = self._states[state]
        longer = suffix + bytes([byte])
        # A place is (bytes from there to the end, last token before it, tokens before it less the total).
        change, last = next((less + 1, longer[len(suffix) - size:]) for size, before, less in places
                            if longer[len(suffix) - size:] in self._tokens
                            and self._may_follow(before, longer[len(suffix) - size:]))
        open_places = [(size + 1, before, less - change) for size, before, less in places
                       if longer[len(suffix) - size:] in self._prefixes]
        places = (*open_places, (0, last, 0))
        key = (longer[len(longer) - places[0][0]:], places)
        if key not in self._number:
            self._number[key] = len(self._states)
            self._states.append(key)
        step = self._next[state << 8 | byte] = self._number[key], change
        return step

    def count(self, piece: bytes) -> int:
        if len(self._next) > MAX_TRANSITIONS:
            self._reset()
            self._stands.clear()
        state = tokens = 0
        for byte in piece:
            state, change = self._next.get(state << 8 | byte) or self._compile(state, byte)
            tokens += change
        return tokens


class ChunkMap(NamedTuple):
    """What a chunk does to the count; ``tokens`` is None when no count starts inside it."""

    head: str
    tokens: int | None
    tail: str


class Counter(dict):
    """Counts by word for one tokenizer file, and the counting of whole texts."""

    def __init__(self, path: str):
        super().__init__()
        import regex
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._transducer = Transducer(spec["model"]["vocab"], spec["model"]["merges"])
        self._pieces = regex.compile(PIECES)
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")

    def run(self, text: str) -> int:
        """Tokens of a text that is read from a fresh start to its end."""
        return sum(self._transducer.count(p.encode()) for p in self._pieces.findall(text))

    def __missing__(self, word: str) -> int:
        n = self[word] = self.run(word if word[:1] == "\n" else " " + word)
        return n

    def section(self, text: str) -> int:
        """Tokens of a text without special strings."""
        flat = text.replace("\n", " ")
        if "   " in flat or flat.endswith("  ") or not flat.isprintable():
            return self.run(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self.run(first) + sum(map(self.__getitem__, words))

    def chunk_map(self, chunk: str) -> ChunkMap:
        cuts = re.compile(r"(?<=\S)[ \n]")
        first = cuts.search(chunk)
        if not first:
            return ChunkMap(chunk, None, "")
        last = len(chunk) - 1
        while not (chunk[last] in " \n" and not chunk[last - 1].isspace()):
            last -= 1
        return ChunkMap(chunk[:first.start()], self.section(chunk[first.start():last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tokens is None:
            seam = self.chunk_map(a.head + b.head)
            if b.tokens is None:
                return seam
            if seam.tokens is None:
                return b._replace(head=seam.head)
            return ChunkMap(seam.head, seam.tokens + self.section(seam.tail) + b.tokens, b.tail)
        if b.tokens is None:
            seam = self.chunk_map(a.tail + b.head)
            if seam.tokens is None:
                return a._replace(tail=seam.head)
            return ChunkMap(a.head, a.tokens + self.section(seam.head) + seam.tokens, seam.tail)
        return ChunkMap(a.head, a.tokens + self.section(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        if not text:
            return 0
        if len(self) > KNOWN_WORDS:
            self.clear()
        sections = self._special.split(text)
        return len(sections) - 1 + sum(self._count_section(s, chunk_chars) for s in sections)

    def _count_section(self, text: str, chunk_chars: int) -> int:
        if len(text) <= chunk_chars:
            return self.section(text)
        maps = [self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        only, = maps
        return self.section(only.head) + (only.tokens or 0) + self.section(only.tail)


_counters: dict[str, Counter] = {}


def counter(path: str) -> Counter:
    """This process's counter for a tokenizer file."""
    if path not in _counters:
        _counters[path] = Counter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: the identifier, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens)."""
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = T.StructType([T.StructField(id_col, rows.schema[0].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = counter(tokenizer)
        for b in batches:
            n = pa.array([c.count(t.as_py()) for t in b.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.diff(text_bytes(b.column(1))[1])), n],
                                             [id_col, "n_bytes", "n_tokens"])

    return rows.mapInArrow(counts, schema).withColumn("over_limit", F.col("n_tokens") > limit)
