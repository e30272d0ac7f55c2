"""Packing, token counts and token files against the tokenizers library itself."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import packing, repair, token_counts
from ledgerlens.llm.tokens import Encoder, tokenizer_path

DOCS = "doc_id long, text string, n_tokens string, ids int"  # with names that the operators use themselves


def odd_texts(n: int = 3000) -> list[str]:
    rng = random.Random(5)
    fixed = ["", " ", "\n", "a\n\n", "a \n b", "don't we'll", "x<|endoftext|> y", "a\tb", "é́ İ ΣΑΣ", "!\x1c! a", "1234 5,6", "a" * 300]
    fixed += [f"a {w}{m} b\n{w}{m} {w}" for w in ("word", "Über", "don't", "a1", "x́", "") for m in (",###", "?!", "***", "&&&&", "'s.", "<|endoftext|>!")]
    letters = " \n\ta1é,.'s<|>thein"
    return fixed + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def rows() -> list[tuple]:
    texts = [None, *odd_texts(150), "word " * 5000, "again and again", "again and again"]
    return [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, "again and again", "x", 1), (None, "no id", None, None)]


def ids_of(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_the_library(name):
    known, library = Encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    for text in odd_texts():
        assert np.frombuffer(known.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_transducer_counts_like_the_library_in_chunks_of_any_size():
    c, library = token_counts.counter(tokenizer_path("byte_bpe_50k.json")), Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for text in odd_texts():
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert [c.count(text, size) for size in (1, 3, 7, 1 << 16)] == [expected] * 4, text


def test_token_counts(spark):
    docs = spark.createDataFrame(rows(), DOCS)
    got = token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), 1024).collect()
    expected = [(r[0], len((r[1] or "").encode()), n := len(ids_of("byte_bpe_50k.json", r[1])), n > 1024) for r in rows()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_plan_fits_and_is_as_good_as_best_fit_over_single_pieces():
    rng = random.Random(1)
    for _ in range(30):
        cap = 60
        counts = {n: rng.randint(1, 40) for n in rng.sample(range(1, cap + 1), 25)}
        fill, places = defaultdict(int), 0
        for r in packing.plan(counts, cap):
            for rank in range(r.rank, r.last + 1):
                fill[r.sequence + (rank - r.rank) // r.each] += r.length
                places += 1
        bins = []  # best fit decreasing, piece by piece
        for n in sorted((x for k, v in counts.items() for x in [k] * v), reverse=True):
            fit = min((b for b in bins if b[0] >= n), default=None, key=lambda b: b[0])
            if fit is None:
                bins.append(fit := [cap])
            fit[0] -= n
        assert places == sum(counts.values()) and max(fill.values()) <= cap and len(fill) == len(bins)


def test_packed_documents_fill_sequences_without_gaps(spark):
    got = packing.pack_documents(spark.createDataFrame(rows(), DOCS), tokenizer_path("word_bpe_49k.json")).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, bytes(r.ids)))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    for i, text in [r[:2] for r in rows() if r[0] != 3]:
        joined = np.frombuffer(b"".join(b for _, b in sorted(texts[i])), "<u4").tolist()
        assert joined == ids_of("word_bpe_49k.json", text) + [0]


def test_repair_round_trip_and_random_access():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0, int), np.array([7]), np.full(5000, 9), rng.integers(0, 5, 20000), rng.zipf(1.4, 30000) % 900):
        ids = ids.astype("<u4")
        block = repair.Block(repair.Block.pack(ids, [len(ids)], 1000))
        assert len(ids) == 0 or np.array_equal(block.ids(0, len(ids)), ids)
        for a in range(0, len(ids) - 10, 977):
            assert np.array_equal(block.ids(a, a + 9), ids[a:a + 9])


def test_large_vocabularies_keep_their_ids():
    rng = np.random.default_rng(4)
    for size in (61_440, 61_441, 130_000, 1_000_000):
        ids = np.concatenate([np.tile(rng.integers(0, size, 50), 40), rng.integers(0, size, 1000), [size - 1]]).astype("<u4")
        data = repair.Block.pack(ids, [len(ids)], size)
        assert np.array_equal(repair.Block(data).ids(0, len(ids)), ids) and len(data) < 4 * len(ids)


def test_token_files_round_trip(spark, tmp_path):
    docs, tokenizer = spark.createDataFrame(rows(), DOCS), tokenizer_path("byte_bpe_50k.json")
    catalog = repair.write_token_files(docs, tokenizer, 2, str(tmp_path / "ids"), files=3)
    got = sorted(repair.read_token_files(catalog, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows()), key=lambda i: -1 if i is None else i)
    at = 0
    for r in got:
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    expected = sorted(zlib.crc32(np.array([*ids_of("byte_bpe_50k.json", r[1]), 2], "<u4").tobytes()) for r in rows())
    assert sorted(zlib.crc32(r.ids) for r in got) == expected


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    assert packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), 9).count() == 0
    catalog = repair.write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), 2, str(tmp_path / "ids"))
    assert repair.read_token_files(catalog, str(tmp_path / "ids")).count() == 0
