"""Archives, conversations, shards and quality rules against plain restatements."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlens.llm import chat, quality, sharding, warc
from ledgerlens.llm.tokens import tokenizer_path


def test_archives_keep_payloads_and_point_repeats_to_the_last_page(spark, tmp_path):
    long, longer = "é" * 700, "x" * 5000
    pages = [(1, "http://a/ b\n", long, 1), (2, None, long, 1), (9, "u", long, 1), (9, "u", long, 1), (3, "u", "short", 1),
             (4, "u", "short", 1), (5, "u", None, 1), (6, "u", "", 1), (None, "u", longer, 1), (7, "u", longer, 1), (8, "u", "\r\n\r\nWARC/1.1\r\n", 1)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, n_bytes int")
    catalog = warc.write_archives(warc.record_chunks(df, chunk_bytes=999), str(tmp_path))
    rows = warc.read_archives(catalog, str(tmp_path), chunk_bytes=512).collect()
    last = {9: 9, 1: 9, 2: 9, None: 7}
    got = sorted((str(r.page_id), r.bytes_so_far, r.digest_so_far, r.record_type, r.refers_to) for r in rows if r.is_last)
    expected = sorted((str(i), len(b := (t or "").encode()), hashlib.sha1(b).hexdigest(),
                       *(("revisit", last[i]) if last.get(i, i) != i else ("response", None))) for i, _, t, _ in pages)
    assert got == expected
    chunks = sorted((r.chunk_no, bytes(r.data)) for r in rows if r.page_id == 7)
    assert len(chunks) == 10 and b"".join(d for _, d in chunks).decode() == longer
    assert warc.read_archives(warc.write_archives(warc.record_chunks(df.limit(0)), str(tmp_path)), str(tmp_path)).count() == 0


def test_escape_is_reversible_and_leaves_no_control_string():
    for c in chat.CONTROL:
        for text in (c, c[0] + "\\" + c[1:], c * 3, c[0] + c, "a\\" + c + "\\", c[0] + "\\\\" + c[1:] + c, "<" * 5 + "[["):
            assert chat.unescape(chat.escape(text)) == text
            assert not any(x in chat.escape(text) for x in chat.CONTROL)


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that quote control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]", 1), (1, 1, "assistant", "<|done|> é</s>", 1), (1, 2, "assistant", "", 1), (1, 3, None, None, 1),
             (None, 0, "assistant", " a  b\n\n", 1), (2, 0, "system", "x", 1), (2, 0, "system", "x", 1), (2, None, "assistant", "w " * 3000, 1), (3, 1, "<|says|>", "y", 1)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, loss int")
    path = tokenizer_path("byte_bpe_50k.json")
    got = {r.conv_id: r for r in chat.read_conversations(chat.format_turns(df, path), path).collect()}
    by_conv = defaultdict(list)
    for c, t, r, x, _ in sorted(turns, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1])):
        by_conv[c].append((r or "", x or ""))
    assert set(got) == set(by_conv)
    for c, said in by_conv.items():
        learned = "".join(x for r, x in said if r == "assistant")
        assert got[c].n_turns == len(said)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in said).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.read_conversations(chat.format_turns(df.limit(0), path), path).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i % 7, "é" * (i % 50), "s", 1) for i in range(4000)] + [(5, None, "s", 1), (None, "x" * 9000, "s", 1)] + [(1, "same", "s", 1)] * 3000
    df = spark.createDataFrame(rows, "doc_id long, text string, _shardless string, _n int")
    got = sharding.shard_by_bytes(df, 6).collect()
    slots, size = defaultdict(list), Counter()
    for r in got:
        assert r.size == len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert len(got) == len(rows) and sorted(size) == list(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 300
    assert sharding.shard_by_bytes(df.limit(0), 6).count() == 0


def count_like_quality(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= set(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    texts = [None, "", " \n ", "a b c d e f g h", "a b c d e f g h a b c d e f g h i", "a " * 30, "é x #\n\n#\n# \r\n#", "one two\none two\n" * 9]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n_words int")
    got = {r.text: tuple(r.measures)[:5] for r in quality.measure(df).collect()}
    assert got == {t: count_like_quality(t) for t in texts}


def test_rules_find_planted_junk_and_leave_prose(spark):
    prose = " ".join(f"word{i % 97}s." if i % 9 == 0 else f"term{i}" for i in range(60)) + "."
    rows = [(i, prose.replace("term", f"t{i}x")) for i in range(300)] + [(1000 + i, prose.replace(" ", " ### ")) for i in range(15)]
    df = spark.createDataFrame(rows + [(5000, None)], "doc_id long, text string")
    kept = {r.doc_id for r in quality.filter_documents(df).select("doc_id").collect()}
    assert kept == set(range(300))
    assert quality.filter_documents(df.limit(0)).count() == 0
