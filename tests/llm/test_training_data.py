"""Each operator against a brute-force version on small rows made up for these tests."""

import hashlib
import math
import random
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm.chat_format import format_chats, loss_text, read_turns
from tessera.llm.embedding_dedup import linked_vectors
from tessera.llm.language_model import score_texts
from tessera.llm.license_scan import CLASSES, _notices, sample_paragraphs, scan_licenses, train
from tessera.llm.line_dedup import cut_repeated_lines, drop_repeated_lines
from tessera.llm.minhash_dedup import near_duplicates, rare_shingle_pairs, rare_shingles
from tessera.llm.packing import best_fit, pack_documents
from tessera.llm.quality_rules import keep_good, quality_of
from tessera.llm.queries import line_copies
from tessera.llm.repeat_removal import GRAM, _contexts, maximal_repeats, remove_repeats
from tessera.llm.source_mixing import mix_sources, mixing_plan, with_copies
from tessera.llm.text_arrays import text_slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tag int, id string, hash long"


def make_docs(spark, rows):
    """Documents with columns whose names could clash with an operator's own."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 1, "x", 2) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", *("".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(300))]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = "\n".join([say(30), say(25), say(8)])
    base = say(150)
    texts = [None, "", " \n\t ", "one", "One", base, base, base.upper(), base + " more", "x" * 400, "a\n" * 90, say(9000)]
    texts += [f"{say(40)}\n{passage}\n{say(20)}" for _ in range(6)] + [say(120) for _ in range(10)]
    texts += [" ".join(w if rng.random() > 0.02 else "new" for w in base.split()) for _ in range(8)]
    out = [(i, t, rng.choice(["a", "b", None])) for i, t in enumerate(texts)]
    return [*out, out[5], (None, say(60), "a")]


def bytes_words(text):
    return (text or "").encode().split()


def test_quality_counts(spark, rows):
    docs = make_docs(spark, rows)
    got = docs.select("text", quality_of(F.col("text"), F.col("lang")).alias("q")).collect()
    for r in got:
        words = bytes_words(r["text"])
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r["q"]["n_words"], r["q"]["n_repeat_words"]) == (len(words), len(repeated))
    assert keep_good(docs).columns == docs.columns
    assert keep_good(docs.limit(0)).count() == 0


def test_chat_round_trip(spark):
    texts = ["hi", "<|im_end|>", "<\\|im_start|>a", "line\nline", "", None, "<", "|>", "<\\\\|"]
    turns = [(c, t, ["user", "assistant", "assistant", None][(t + c) % 4], texts[(t * c) % 9]) for c in range(6) for t in range(7)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = format_chats(frame).select("conv_id", read_turns(F.col("formatted")).alias("t"), loss_text(F.col("segments")).alias("loss"))
    for r in got.collect():
        own = [(x[2] or "", x[3] or "") for x in turns if x[0] == r["conv_id"]]
        assert [tuple(t) for t in r["t"]] == own
        assert r["loss"] == "".join(t for role, t in own if role == "assistant")
    assert format_chats(frame.limit(0)).count() == 0


def components(items, linked):
    root = list(range(len(items)))
    for _ in items:
        for i, a in enumerate(items):
            for j in range(i):
                if linked(a, items[j]):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates(spark, rows):
    own = [r for r in rows if r[0] is not None]

    def shingles(text):
        words = [w.lower() for w in bytes_words(text)]
        return {tuple(words[i:i + 4]) for i in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} if words else set()

    sets = [shingles(t) for _, t, _ in own]
    root = components(sets, lambda a, b: bool(a and b) and 100 * len(a & b) >= 80 * len(a | b))
    names = {r: min(own[i][0] for i in range(len(own)) if root[i] == r) for r in root}
    want = sorted((own[i][0], len(sets[i]), names[root[i]]) for i in range(len(own)))
    got = near_duplicates(make_docs(spark, own)).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    assert near_duplicates(make_docs(spark, rows)).count() == len(rows)
    assert near_duplicates(make_docs(spark, rows).limit(0)).count() == 0


def test_rare_shingles_keep_similar_sets(spark):
    rng = random.Random(5)
    base = rng.sample(range(1000), 60)
    sets = [sorted({s if rng.random() > share else rng.randrange(3000) for s in base[:rng.randint(1, 60)]})
            for share in (0.0, 0.05, 0.1, 0.3) for _ in range(40)]
    frame = spark.createDataFrame([((i, 0), i % 7, s) for i, s in enumerate(sets)],
                                  "node struct<id: long, tag: long>, root long, shingles array<long>")
    got = {(r["a"]["id"], r["b"]["id"]) for r in rare_shingle_pairs(rare_shingles(frame, 80), frame.select("node", "root"), 80).collect()}
    pairs = [(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if a % 7 != b % 7]
    share = lambda a, b: 100 * len({*sets[a]} & {*sets[b]}) / len({*sets[a]} | {*sets[b]})
    assert {(a, b) for a, b in pairs if share(a, b) >= 80} <= got <= set(pairs)
    assert len(got) < len(pairs) / 4


def test_repeated_bytes(spark, rows):
    first = {}
    order = lambda i: 1 << 62 if i is None else i
    for i, t, _ in rows:
        data = (t or "").encode()
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(order(i), first.get(data[p:p + 50], 1 << 62))
    want = []
    for i, t, _ in rows:
        data = (t or "").encode()
        gone = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < order(i) for q in range(p, p + 50)}
        want.append((str(i), bytes(b for p, b in enumerate(data) if p not in gone)))
    got = remove_repeats(make_docs(spark, rows)).collect()
    assert sorted((str(r["doc"]["doc_id"]), bytes(r["kept"])) for r in got) == sorted(want)
    for r in got:
        data, spans = (r["doc"]["text"] or "").encode(), r["removed"]
        assert len(r["kept"]) == len(data) - sum(s["end"] - s["start"] for s in spans)
        assert all(a["end"] < b["start"] for a, b in zip(spans, spans[1:]))
    assert remove_repeats(make_docs(spark, rows).limit(0)).count() == 0


def test_maximal_repeats_have_all_occurrences():
    """Every string that several anchors share and that no neighbouring byte extends for all of them."""
    rng = np.random.default_rng(5)
    count, reach, length = 40, 50 - GRAM, 50
    around = np.tile(rng.integers(0, 2, 2 * reach), (count, 1))
    around[rng.random(around.shape) < 0.03] = 2
    before, after = rng.choice([reach, reach, 20, 3], count), rng.choice([length, length, 45, 30], count)
    around[:, :reach][np.arange(reach) >= before[:, None]] = 0
    around[:, reach:][np.arange(reach) >= after[:, None] - GRAM] = 0
    around[-4:], before[-4:], after[-4:] = around[0], before[0], after[0]
    rows = {"hash": np.repeat(np.array([7, 9], np.uint64), count // 2), "before": before.astype(np.uint8),
            "after": after.astype(np.uint8), "bytes": around.astype(np.uint8)}

    def group(i, back, ahead):
        return frozenset(j for j in range(count) if rows["hash"][j] == rows["hash"][i] and before[j] >= back and after[j] >= ahead
                         and (around[i, :back] == around[j, :back]).all()
                         and (around[i, reach:reach + ahead - GRAM] == around[j, reach:reach + ahead - GRAM]).all())

    want = set()
    for i in range(count):
        for back in range(before[i] + 1):
            for ahead in range(max(GRAM, length - back), after[i] + 1):
                own = group(i, back, ahead)
                wider = [group(i, back + 1, ahead)] if back < before[i] else []
                wider += [group(i, back, ahead + 1)] if ahead < after[i] else []
                if len(own) > 1 and own not in wider:
                    want.add((back, ahead, own))
    got = [(back, ahead, frozenset(own[group == g].tolist())) for back, ahead, group, own in maximal_repeats(rows, length)
           for g in np.unique(group)]
    assert len(got) == len(set(got)) > 10 and set(got) == want


def test_repeated_lines(spark, rows):
    docs = make_docs(spark, rows)
    out = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    passages = [i for i, t, _ in rows if i is not None and 12 <= i < 18]
    assert out[passages[0]]["removed_runs"] is None
    assert all(len(out[i]["text"].split("\n")) == 2 for i in passages[1:])
    assert out[5]["removed_runs"] is None and out[6]["text"] == ""
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_repeated_lines(spark, rows, tmp_path):
    footer = [(200 + i, f"text number {i}\nread more about this in our next issue\nend", None) for i in range(5)]
    own = [r for r in dict.fromkeys(rows) if r[0] is not None] + footer
    make_docs(spark, own).write.parquet(str(tmp_path / "documents.parquet"))
    seen, want = set(), {}
    for i, text, _ in own:
        kept = []
        for line in (text or "").split("\n"):
            key = line.encode().strip()
            if not key or key not in seen:
                kept.append(line)
            seen.add(key)
        want[i] = None if text is None else "\n".join(kept)
    assert {r["doc_id"]: r["text"] for r in line_copies(spark, str(tmp_path)).collect()} == want


def test_removed_runs_are_maximal(spark, tmp_path):
    """Every run of lines that also starts earlier, unless a longer one of the same text holds it."""
    rng = np.random.default_rng(11)
    passage = [f"line {i} of a passage" for i in range(23)]
    texts = [[f"word {w}" for w in rng.integers(0, 3, rng.integers(1, 14))] for _ in range(12)]
    texts += [passage, passage[3:20], ["own"] + passage[:11] + passage[5:], passage[7:], passage]
    make_docs(spark, [(i, "\n\n".join(t), None) for i, t in enumerate(texts)]).write.parquet(str(tmp_path / "documents.parquet"))
    seen, want = set(), {}
    for i, lines in enumerate(texts):
        ends = []
        for start in range(len(lines)):
            runs = [tuple(lines[start:end]) for end in range(start + 1, len(lines) + 1)]
            ends.append(start + sum(run in seen for run in runs))
            seen.update(runs)
        want[i] = [(s, e - s) for s, e in enumerate(ends) if e > max([s, *ends[:s]])]
    got = {r["doc_id"]: [tuple(run) for run in r["removed_runs"] or []] for r in line_copies(spark, str(tmp_path)).collect()}
    assert got == want and max(n for runs in got.values() for _, n in runs) == 23


def test_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((30, 64))
    vectors = [list(map(float, v)) for v in np.concatenate([base, base[:8] + 0.02 * rng.standard_normal((8, 64)), base[:3]])]
    items = [(i, v, i % 2 if i < 30 else (i - 30) % 8 % 2 if i < 38 else 0) for i, v in enumerate(vectors)]
    items += [(90, None, 1), (91, [0.0] * 64, 1), (92, [math.nan] * 64, 1), (93, vectors[0], None), (94, [1.0, None], 0), (95, [], 0)]
    ok = [i for i, v, label in items if v and label is not None and None not in v and any(v) and not math.isnan(v[0])]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    linked = lambda a, b: a[2] == b[2] and a[0] in ok and b[0] in ok and cosine(a[1], b[1]) >= 0.98
    want = {a[0]: sum(a is not b and linked(a, b) for b in items) for a in items}
    frame = spark.createDataFrame(items, "vec_id long, embedding array<double>, label int")
    assert {r["vec_id"]: r["n_links"] for r in linked_vectors(frame).collect()} == want
    assert linked_vectors(frame.limit(0)).count() == 0


def test_scores(spark, rows):
    train = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 1
    tokens = [([w.lower() for w in bytes_words(t)] + [None], i is not None and zlib.crc32(str(i).encode()) % 5 != 1) for i, t, _ in rows]
    counts = Counter(w for t, used in tokens if used for w in t)
    size = math.log10(counts.total() + 0.5 * (len(counts) + 1))
    want = sorted(sum(math.log10(counts[w] + 0.5) - size for w in t) for t, _ in tokens)
    got = score_texts(make_docs(spark, rows), train).collect()
    assert sorted(r["base_score"] for r in got) == pytest.approx(want)
    assert all(r["score"] < 0 for r in got)
    assert score_texts(make_docs(spark, rows).limit(0), train).count() == 0


def test_scores_know_single_occurrences(spark):
    seen = [f"w{i}" for i in range(200)]
    mixed = random.Random(1).sample(seen, 200)
    texts = [seen, seen, mixed, [f"v{i}" for i in range(200)]]
    docs = make_docs(spark, [(i, " ".join(t), None) for i, t in enumerate(texts)])
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") == 0).collect()}
    assert got[1] > got[2] + 100 and got[2] > got[3] + 10


def test_mix(spark, rows):
    docs = make_docs(spark, rows)
    size = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(F.lit(1)), F.first("n_chars")).collect()}
    plan = mixing_plan(docs)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in plan.collect()}
    assert set(targets) == set(size)
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(s for s, _ in targets.values()))
    assert all(t <= 3 * s for s, t in targets.values())
    copies = with_copies(docs, plan).select("doc.doc_id", "mix.copies").collect()
    assert mix_sources(docs).count() == sum(r["copies"] for r in copies)
    assert mix_sources(docs.limit(0)).count() == 0


def test_packing(spark, rows):
    home, offset, capacity = best_fit([500, 300, 200, 24, 1000], [512, 1024])
    assert all(sum(x for x, h in zip([500, 300, 200, 24, 1000], home) if h == k) <= c for k, c in enumerate(capacity))
    packed = pack_documents(make_docs(spark, rows)).collect()
    assert sum(r["n_words"] for r in packed) == sum(len(bytes_words(t)) for _, t, _ in rows)
    places = {(r["sequence_id"], r["offset"] + i) for r in packed if r["n_words"] for i in range(r["n_words"])}
    assert len(places) == sum(r["n_words"] for r in packed)
    assert all(r["offset"] + r["n_words"] <= r["capacity"] for r in packed if r["n_words"])
    assert pack_documents(make_docs(spark, rows).limit(0)).count() == 0


def test_wrapped_licenses(spark):
    texts = {"This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License": ["cc-by-nc"],
             "This work is licensed under the GNU\nGeneral Public License, version 3": ["gpl"],
             "Some words\nThis work is\nlicensed under a Creative\nCommons Attribution-\nShareAlike 4.0\nInternational License\nmore": ["cc-by-sa"],
             "Released under the MIT License.\nThis work is licensed under the GNU\nGeneral Public License, version 3": ["gpl", "mit"],
             "Licensed under CC BY 4.0\nLicensed under CC BY-NC 4.0": ["cc-by", "cc-by-nc"]}
    prose = [(100 + i, f"the {i} rivers of this land run\nunder old bridges to the sea", None) for i in range(40)]
    docs = make_docs(spark, [*((i, t, None) for i, t in enumerate(texts)), *prose])
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert [got[i]["families"] for i in range(len(texts))] == list(texts.values())
    assert [n["paragraph"] for n in got[2]["notices"]] == [1]
    assert not any(got[i]["families"] for i, _, _ in prose)


@pytest.fixture(scope="module")
def families():
    """Families that a classifier trained without Spark finds in one text."""
    model = train([f"an ordinary line about matter number {i} and all that it holds" for i in range(300)])
    return lambda text: [CLASSES[n.label] for s in text_slices(pa.array([text])) for _, n in _notices(s, model, 0.5, 0.6)]


# The notices below are made up for the test; most of their wordings are not among the library's templates.
@pytest.mark.parametrize("text, family", [
    ("This is free software under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lgpl"),
    ("GNU Lesser General Public License as published by the Free Software Foundation", "lgpl"),
    ("Use it under the GNU Affero General Public License as published by the Free Software Foundation", "agpl"),
    ("Licensed under CC BY-ND 4.0.", "cc-by-nd"),
    ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc-sa"),
    ("Text and pictures are licensed under CC BY-NC-ND 3.0.", "cc-by-nc-nd"),
    ("Text and pictures are licensed under CC BY 3.0.", "cc-by"),
    ("Licensed under the Apache License, Version 1.1", "unknown"),
    ("SPDX-License-Identifier: MIT", "unknown"),
    ("This program is licensed under the GNU General Public License, version 2", "gpl"),
    ("This work is licensed under the GNU\nAffero General Public License, version 3", "agpl"),
    ("Copyright Example Press. All rights reserved.", "proprietary"),
    ("All rights reserved by Example Press", "proprietary"),
    ("He said that all rights reserved for citizens were lost in 1933.", None),
    ("They lost all rights\nreserved for them.", None),
])
def test_related_licenses_are_told_apart(families, text, family):
    assert families(text) == ([] if family is None else [family])


def test_clashing_column_names(spark):
    names = ["mix", "_mix_source", "removed_runs", "removed", "kept", "_id", "_tag", "_own_tag", "doc", "id", "tag", "mark", "hash", "copies", "of"]
    line = "a line of words that comes back in later texts " * 6
    docs = spark.createDataFrame([(i, f"{line}\nnumber {i}", "s", *range(len(names))) for i in range(3)],
                                 ["doc_id", "text", "source", *names])
    own = [tuple(range(len(names)))] * 3
    assert [tuple(r[n] for n in names) for r in mix_sources(docs).collect()] == own
    for cut in (cut_repeated_lines(docs), remove_repeats(docs)):
        assert [tuple(r["doc"][n] for n in names) for r in cut.collect()] == own
    assert sorted(r["text"].count("later") for r in drop_repeated_lines(docs).collect()) == [0, 0, 6]


def test_sampled_paragraphs_come_from_the_whole_text():
    text = "\n".join(f"paragraph {i}" for i in range(1000))
    got = [int(p.split()[1]) for p in sample_paragraphs(text, 20)]
    assert len(set(got)) == 20 and min(got) < 300 and max(got) > 700
    assert sample_paragraphs("\n \none\none", 20) == ["one"]


def test_licenses(spark, rows):
    notices = [(100, "words\nReleased under the MIT License.\nmore", None), (101, "Licensed under CC BY-NC 4.0.", None),
               (102, "You need a driving license to rent a car here", None)]
    got = {r["doc_id"]: r["families"] for r in scan_licenses(make_docs(spark, [*rows, *notices])).collect()}
    assert got[100] == ["mit"] and got[101] == ["cc-by-nc"] and got[102] in ([], ["unknown"])
    assert not any(families for i, families in got.items() if i is None or i < 100)
    assert scan_licenses(make_docs(spark, rows).limit(0)).count() == 0


def test_repeat_removal_holds_few_anchors_at_a_time():
    """A task's memory does not grow with the texts of a batch; these 8 MB are random letters made up for the test."""
    letters = np.random.default_rng(5).integers(97, 123, (2000, 4096), np.uint8)
    ids = pa.array(np.arange(len(letters)))
    texts = pa.array([row.tobytes().decode() for row in letters])
    everything = SimpleNamespace(value=np.full(1 << 20, 255, np.uint8))
    batch = pa.RecordBatch.from_arrays([ids, ids, ids, texts], ["id", "tag", "mark", "text"])
    tracemalloc.start()
    sent = sum(sum(out.column("n").to_pylist()) for out in _contexts(50, 4, everything, everything)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sent > 400_000
    assert peak < 80 << 20, peak >> 20
