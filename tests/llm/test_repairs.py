"""Benchmark passages, periodic runs and conversation repair against brute force, on rows made up for these tests."""

import random
import re

import numpy as np
import pytest

from tessera.llm.conversation_repair import repair_conversations
from tessera.llm.decontaminate import find_leaks, remove_leaks
from tessera.llm.periodic_runs import block_recurrences, find_runs, periodic_runs

#: Columns whose names could clash with an operator's own.
SCHEMA = "doc_id long, text string, leak string, repeats int, doc string, items int"


def make_docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in enumerate(texts)], SCHEMA)


def letters(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.mark.parametrize("part_rows", [1 << 20, 7])
def test_leaks(spark, part_rows):
    rng = random.Random(5)
    vocabulary = ["the", "Of", "été", "x1", *("".join(rng.choices("abcdeßÉ", k=4)) for _ in range(60))]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    long, short, other = say(24), say(3), say(10)
    items = [(1, " ".join(long)), (1, " ".join(long)), (10, ", ".join(long[5:20]).upper()), (9, " ".join(short)), (3, None),
             (4, " . "), (None, " ".join(other)), (5, "zzz")]
    texts = [None, "", "...", " ".join(say(30) + long + say(5)), "-".join(long[3:13]), " ".join(long[3:12]), " ".join(short * 3),
             "zzz", "a\nzzz b (zzz) c", "; ".join(say(4) + other), " ".join(say(3000) + long[:12] + say(3000)), " ".join(short), "zzz"]
    windows = {}
    for item, text in items:
        w = letters(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).update([] if item is None else [str(item)])
    docs = make_docs(spark, texts)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc"]["doc_id"]: r["leak"] for r in find_leaks(docs, bench, part_rows=part_rows).collect()}
    for i, text in enumerate(texts):
        w, hit, found = letters(text), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    found |= windows[tuple(w[j:j + n])]
        spans = got[i]["spans"]
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), len(hit), sorted(found))
        assert {k for a, b in zip(spans[::2], spans[1::2]) for k in range(a, b)} == hit
        assert letters(got[i]["rest"]) == [x for k, x in enumerate(w) if k not in hit] if hit else got[i]["rest"] is None


def test_leaks_removed(spark):
    docs = make_docs(spark, ["a b. secret answer; c", "clean text", None])
    bench = spark.createDataFrame([(1, "Secret answer")], "item_id long, text string")
    assert [r["text"] for r in remove_leaks(docs, bench).collect()] == ["a b. ; c", "clean text", None]
    whole = remove_leaks(docs, bench, whole_documents=True)
    assert whole.columns == docs.columns and [r["doc_id"] for r in whole.collect()] == [1, 2]
    assert remove_leaks(docs.limit(0), bench).count() == 0
    assert remove_leaks(docs, bench.limit(0)).collect() == docs.collect()


def runs_of(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                size = i - start + q
                if i > start and size >= max(6, 4 * q) and not any(a <= start and start + size <= a + b for a, b, _ in found):
                    found.append((start, size, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_numbers():
    rng = random.Random(1)
    for _ in range(1500):
        words = []
        while len(words) < 70:
            period = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 12))]
            words += (period * rng.randint(1, 9))[:rng.randint(1, 70)]
        words = words[:rng.randint(0, 90)]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64))] == runs_of(words)


def test_block_recurrences():
    numbers = np.random.default_rng(2).integers(0, 3, 200)
    for size in (1, 2, 4, 8):
        starts = np.arange(0, 200 - 3 * size, size)
        want = {(i, d) for i, s in enumerate(starts) for d in range(size, 2 * size)
                if (numbers[s:s + size] == numbers[s + d:s + d + size]).all()}
        assert set(zip(*map(np.ndarray.tolist, block_recurrences(numbers, starts, size)))) == want


def test_collapsed_texts(spark):
    texts = [None, "", " \n", "no no no no no no\nyes", "a b " * 500, "la " * 5, "x y\tz  " * 4 + "x q", "é ü " * 3 + "é ü",
             " ".join(map(str, range(3000))), ("w " * 6 + "v ") * 4]
    got = {r["doc"]["doc_id"]: r["repeats"] for r in periodic_runs(make_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_of(words)
        gone = {k for a, b, q in runs for k in range(a + q, a + b)}
        assert (got[i]["n_words"], [tuple(r) for r in got[i]["runs"]]) == (len(words), runs)
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert got[3]["collapsed"] == "no yes"
    assert periodic_runs(make_docs(spark, texts).limit(0)).count() == 0


def test_repaired_conversations(spark):
    # turns made up for this test: (conversation, turn, role, text)
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
             (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 4, "assistant", "Three."),
             (3, 0, "system", "Be kind."), (3, 1, "user", "Cut of"), (3, 2, "assistant", "Yes."), (3, 2, "assistant", "Yes."),
             (4, None, None, None), (4, None, "user", " \t"), (5, 3, "assistant", "Sure!"), (None, 1, "user", "Lost?")]
    frame = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn long, role string, text string, cost int, rows string")
    got = {r["conv_id"]: r for r in repair_conversations(frame).collect()}
    short = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in got.items()}
    assert short == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 0, 0, 1, 2, "DKK"), 3: (0, 0, 1, 1, 1, 5, "RDKD"), 4: (0, 2, 0, 0, 1, 4, "DD"),
                     5: (0, 0, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 2, "D")}
    assert [tuple(t) for t in got[2]["turns"]] == [("user", "Two."), ("assistant", "Three.")]
    assert repair_conversations(frame.limit(0)).count() == 0


def test_long_conversation_gets_missing_turns(spark):
    turns = [(7, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(3001) if t != 1501]
    got = repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    # one user turn without an answer goes, and the last one too
    assert (got["gaps"], got["cost"], got["audit"].count("D"), len(got["turns"])) == (1, 4, 2, 2998)
