"""Operations on documents against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillwise.llm import decontamination, line_dedup, personal_data
from tillwise.llm.decontamination import benchmark_passages
from tillwise.llm.exact_dedup import exact_duplicates
from tillwise.llm.hashing import raw_bytes
from tillwise.llm.line_dedup import without_repeated_lines
from tillwise.llm.mixing import mix_sources, mixture, word_count
from tillwise.llm.near_duplicates import near_duplicates
from tillwise.llm.personal_data import find_personal_data, learn_segments, model_spans, pattern_spans
from tillwise.llm.substring_dedup import without_repeated_passages
from tillwise.llm.tables import kept
from tillwise.llm.toxicity import score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The last columns have names that the operations use themselves.
SCHEMA = "doc_id long, text string, source string, line_no int, component_id string, n_removed string, size string"


def _edited(words: list[str], draw: random.Random, edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(4)
    base = [f"w{draw.randrange(3000)}" for _ in range(400)]
    texts = [None, "", " \n\t ", "one", "one", "Two words", "two  words", "é ß ñ x", "a" * 5000, "b b b " * 300]
    texts += [" ".join(base), " ".join(base).replace(" ", "\n", 7), " ".join(base).upper()]
    texts += [" ".join(_edited(base, draw, e)) for e in (1, 2, 4, 8, 12, 16, 30) for _ in range(3)]
    texts += [" ".join(base[a:a + 120]) + f"\nlast line number {a} of this made up text" for a in range(0, 240, 40)]
    texts += ["\n".join([f"line {i % 3} is here again and again", "Short one", "", f"only {i} {i} {i} {i}"]) for i in range(6)]
    sources = ["b", "a", None, "ç", "hot", "hot", "hot"]
    return [(i * 3 - 9, t, sources[i % 7], 1, "x", "y", "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(frame) -> dict:
    found = {r["doc_id"]: r for r in frame.collect()}
    assert len(found) == frame.count()
    return found


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[a:a + 4]) for a in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, two = sorted((find(a), find(b)))
                root[two] = one
    # Small blocks, so that groups are searched in parts.
    for block in (400_000, 900):
        found = _by_id(near_duplicates(docs, shingle=4, block_shingles=block))
        assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
            i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_repeated_lines(docs, rows, empty):
    equal, near, expected = set(), set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = tuple(re.sub(r"[\x20\x09-\x0D]+", " ", line.lower()).strip(" ").split(" "))
            if words == ("",):
                kept.append(line)
                continue
            keys = {words} | {words[:k] + words[k + 1:] for k in range(len(words))} if len(words) >= 5 else set()
            if words not in equal and not keys & near:
                kept.append(line)
            equal.add(words)
            near |= keys
        expected[i] = None if text is None else "\n".join(kept)
    result = without_repeated_lines(docs)
    assert {i: r["text"] for i, r in _by_id(result).items()} == expected
    assert set(docs.columns) <= set(result.columns)
    assert without_repeated_lines(empty).count() == 0


def test_lines_are_normalised_once(docs, monkeypatch):
    plans = {}

    def keep(frame, name):
        plans[name] = frame._jdf.queryExecution().optimizedPlan().toString().split("\n")
        return kept(frame, name)

    monkeypatch.setattr(line_dedup, "kept", keep)
    line_dedup.repeated_lines(docs)
    for name in ("lines", "likely-lines"):
        steps = [step for step in plans[name] if "lower(" in step]
        assert len(steps) == 1 and "Filter" not in steps[0], name


def test_lines_with_one_more_word_each_are_near_copies(spark):
    pairs = [("alpha one two three four five six seven eight", "one two three four five six seven eight omega"),
             ("one2 two2 three2 four2 five2 six2 seven2 eight2", "one2 two2 three2 five2 four2 six2 seven2 eight2")]
    for n in range(4, 16):  # every place of the word that only one of the lines has
        for i in range(n + 1):
            for j in range(n + 1):
                words = [f"w{n}.{i}.{j}.{k}" for k in range(n)]
                pairs.append((" ".join([*words[:i], "more", *words[i:]]), " ".join([*words[:j], "other", *words[j:]])))
    first, second = ("\n".join(lines) for lines in zip(*pairs, strict=True))
    found = _by_id(without_repeated_lines(spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")))
    assert found[1]["text"] == first and found[2]["text"] == ""


@pytest.mark.parametrize("shard_words", [20_000_000, 700])
def test_source_mixing(docs, rows, empty, shard_words):
    sizes: dict = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        open_ = [s for s in order if s not in full]
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in open_)
        if not (over := {s for s in open_ if level * weight[s] > 2 * sizes[s]}):
            break
        full |= over
    target = {s: 2 * sizes[s] if s in full else level * weight[s] for s in order}
    found = _by_id(mix_sources(docs, shard_words=shard_words))
    taken = dict.fromkeys(order, 0)
    for i, text, source, *_ in rows:
        r = found[i]
        assert r["size"] == len(WORD.findall(text or "")) and r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(target[source]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    whole = [s for s in order if sizes[s] < shard_words]
    assert all(abs(taken[s] - target[s]) <= (1 if s in whole else 150) for s in order)
    mixed = mixture(docs, shard_words=shard_words).groupBy("doc_id").agg(F.sum(word_count(F.col("text"))).alias("n"))
    assert {r["doc_id"]: r["n"] for r in mixed.collect()} == {i: r["taken"] for i, r in found.items() if r["taken"]}
    assert mix_sources(empty).count() == 0


def test_small_sources_meet_their_targets(spark):
    frame = spark.createDataFrame([(i, "word " * 20, "ab"[i % 2]) for i in range(10)], "doc_id long, text string, source string")
    found = mix_sources(frame, weights=(1, 1), share=1.5).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert [(r["target"], r["taken"]) for r in found] == [(150, 300)]


def test_small_sources_stay_in_the_mixture(spark):
    rows = [(i, "word " * 400, "a") for i in range(10)] + [(10, "only five words are here", "b"), (11, "x " * 90, "c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = _by_id(mix_sources(frame))
    assert found[10]["taken"] == found[10]["target"] == 10
    assert [r["pass"] for r in mixture(frame).where("doc_id = 10").orderBy("pass").collect()] == [1, 2]
    few = _by_id(mix_sources(frame, weights=(200, 200, 1), share=1.0))[11]
    assert 0 < few["target"] < 50 and few["target"] <= few["taken"] < few["target"] + 1


def test_repeated_passages(docs, rows, empty):
    first, expected = {}, {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        windows = [tuple(words[a:a + 50]) for a in range(len(words) - 49)]
        gone = {k for a, w in enumerate(windows) if first.get(w, i) < i for k in range(a, a + 50)}
        for w in windows:
            first.setdefault(w, i)
        text = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), text, hashlib.sha256(text.encode()).hexdigest())
    found = _by_id(without_repeated_passages(docs))
    assert {i: tuple(r)[1:] for i, r in found.items()} == expected
    assert any(r["n_removed"] for r in found.values())
    assert without_repeated_passages(empty).count() == 0


def test_exact_duplicates(docs, rows, empty):
    groups: dict = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    for counters in (1000, 3):  # with few counters, some digests count as frequent
        assert {i: tuple(r)[1:] for i, r in _by_id(exact_duplicates(docs, counters)).items()} == expected
    assert exact_duplicates(empty).count() == 0


def test_pattern_spans():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    draw = random.Random(8)
    for _ in range(3000):
        text = "".join(draw.choice("1204+.@ab- ()é_") for _ in range(draw.randint(0, 40)))
        expected = {(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text)
                    if k == "email" or k == "ip" and all(int(x) < 256 for x in m[0].split("."))
                    or k == "phone" and 9 <= sum(c.isdigit() for c in m[0]) <= 15}
        assert {s for s in pattern_spans(text) if s[0] != "card"} == expected
    # Made-up numbers: the first has a valid check digit, the second not.
    assert pattern_spans("4111 1111 1111 1111 or 4111 1111 1111 1112") == [("card", 0, 19)]


def test_model_finds_disguised_personal_data(spark, docs, empty):
    model = learn_segments(["some words of a text to set the made up entities among"])
    # Made up for the test.
    found = {"Write to anna [at] host [dot] org, please": "email", "call (555) 123-4567 now": "phone",
             "pay with 4111.1111.1111.1111 today": "card", "server 10[.]0[.]0[.]7 is down": "ip"}
    assert {t: [k for k, *_ in model_spans(t, [], model)] for t in found} == {t: [k] for t, k in found.items()}
    assert not any(model_spans(t, [], model) for t in ("in 2019 at 10:30", "page 7 of 12", "costs 1,250.00 or more", ""))
    assert find_personal_data(docs).where("spans IS NULL").count() == 0
    assert find_personal_data(empty).count() == 0


def test_training_texts_are_as_long_as_asked(docs, monkeypatch):
    seen = []
    monkeypatch.setattr(personal_data, "learn_segments", lambda texts, seed: seen.append(max(len(t or "") for t in texts)))
    for settings in ({}, {"training_chars": 4000}, {"training_chars": 10}):
        find_personal_data(docs, **settings)
    assert seen == [2000, 4000, 10]


def test_toxicity_on_held_out_documents(spark, docs, empty):
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(1500):
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        toxic = i % 4 == 0
        if toxic:
            words[draw.randrange(40)] = draw.choice(["Zork!", "z0rk", "blarg", "zorks"])  # made-up insults
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic), 1))
    rows += [(2000, None), (2001, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (None, None, 1)], "doc_id long, toxic int, score int")
    found = _by_id(score_toxicity(frame, marks))
    held = [r for i, r in found.items() if r["held_out"] and i < 2000]
    assert len(found) == len(rows) and all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())
    assert {r["score"] for r in score_toxicity(frame, marks.limit(0)).collect()} == {0.0}
    assert score_toxicity(empty, marks).count() == 0


def test_benchmark_passages(spark, docs, empty):
    draw = random.Random(7)
    items = {i: " ".join("".join(draw.choices("abcdefgé", k=draw.randint(2, 9))) for _ in range(draw.randint(8, 40))) for i in range(20)}
    rows, expected = [], {}
    for n in range(60):
        item = n % 20
        text = items[item] if n < 20 else items[item].upper().replace(" ", ",\n")
        if n >= 40:  # a few letters exchanged, added or left out
            letters = list(items[item])
            for _ in range(len(letters) // 25):
                letters[draw.randrange(len(letters))] = draw.choice(["x", "", "yz"])
            text = "".join(letters)
        filler = " ".join("".join(draw.choices("hijklmnop", k=6)) for _ in range(30))
        rows.append((n, f"{filler} {text} {filler}"))
        expected[n] = item
    rows += [(100, None), (101, ""), (102, "nothing of it")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "the"), (0, items[0])], "item_id long, text string")
    found = benchmark_passages(frame, bench).collect()
    assert {r["doc_id"]: r["item_id"] for r in found} == expected
    texts = dict(rows)
    assert all(texts[r["doc_id"]][r["start"]:r["stop"]] == items[r["item_id"]] and r["edits"] == 0 for r in found if r["doc_id"] < 20)
    assert benchmark_passages(empty, bench).count() == 0 and benchmark_passages(frame, bench.limit(0)).count() == 0


def _fewest_edits(item: str, text: str) -> int:
    """Edit distance of an item to the closest part of a text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        before, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(before[j - 1] + (letter != other), before[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("hits", [1, decontamination._HITS])
def test_edits_of_benchmark_items_up_to_the_budget(monkeypatch, hits):
    """Made-up items with one opening; every document holds one of them with up to seven edits."""
    monkeypatch.setattr(decontamination, "_HITS", hits)
    draw = random.Random(11)
    items = {n: "whichofthese" + "".join(draw.choices("abcdefgh", k=n - 12)) for n in range(24, 64)}
    texts = {}
    for n, item in items.items():
        for edits in range(8):
            letters = list(item)
            for at in draw.sample(range(n), edits):
                letters[at] = draw.choice(["x", "", letters[at] + "y"])
            texts[n * 10 + edits] = "".join(draw.choices("klmnop", k=30)) + "".join(letters) + "".join(draw.choices("klmnop", k=9))
    index = decontamination.ItemIndex(list(items), list(items.values()), 0.1, 24)
    data, at = raw_bytes(pa.array(list(texts.values())))
    letters, _, upto = decontamination._folded(data, at)
    found = {(list(texts)[t], index.ids[i]): edits for t, i, _, _, edits in index.matches(letters, upto)}
    fewest = {(t, n): _fewest_edits(item, text) for t, text in texts.items() for n, item in items.items() if abs(t // 10 - n) < 3}
    assert {k: e for k, e in found.items() if k in fewest} == {k: e for k, e in fewest.items() if e <= k[1] // 10}


def test_short_benchmark_items_match_whole_words(spark):
    texts = {1: "He said: the Cat, sat! Then the cat sat.", 2: "the cats at", 3: "bathe cat sat", 4: "thecat sat", 5: "the cat",
             6: "sat", 7: "é Été 42", 8: None, 9: "the cat sit"}
    items = [(1, "The cat sat"), (2, "the cat sat?"), (3, "été"), (4, "42"), (5, "?!"), (6, "a a")]
    frame = spark.createDataFrame([*texts.items(), (10, "a a a a")], "doc_id long, text string").coalesce(1)
    found = benchmark_passages(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, 1, 9, 21, 0), (1, 1, 28, 39, 0), (1, 2, 9, 21, 0), (1, 2, 28, 39, 0), (7, 3, 2, 5, 0), (7, 4, 6, 8, 0),
        (10, 6, 0, 3, 0), (10, 6, 4, 7, 0)]
