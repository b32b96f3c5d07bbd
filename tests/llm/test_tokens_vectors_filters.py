"""Piece tokens against the sentencepiece library; hard negatives and the filter audit against brute-force versions."""

from __future__ import annotations

import itertools
import math
import os
import pickle
import random
import re

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tillwise.llm.filter_audit import TextTrie, filter_interactions, with_text_ranges
from tillwise.llm.hard_negatives import hard_negatives, usable_vectors
from tillwise.llm.piece_tokens import PieceModel, decode_texts, encode_texts, read_model


def _model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts() -> list[str]:
    draw = random.Random(1)
    signs = "aabcdeE the in  \n\t▁①ﬁ½éé́　ｱﾞ漢字😀¨\x00.,019"
    drawn = ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(400)]
    return ["", " ", "  ", " a ", "ﬁ", "①①", "﻿x", "<s> </s>", "a" * 3000, "the " * 900, *drawn]


@pytest.mark.parametrize("rule,trim,fallback", [
    (None, False, True), ("nmt_nfkc", False, True), ("nmt_nfkc", True, True), ("nmt_nfkc", True, False)])
def test_pieces_and_spans_equal_the_library(rule, trim, fallback):
    with open(_model_path(), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if rule:  # the same pieces behind a model with a character map
        made = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        rules = sentencepiece_model_pb2.ModelProto.FromString(made).normalizer_spec
        model.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = trim
    if not fallback:
        model.trainer_spec.byte_fallback = False
        for piece in model.pieces:
            piece.type = piece.NORMAL if piece.type == piece.BYTE else piece.type
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    own = pickle.loads(pickle.dumps(PieceModel(model.SerializeToString())))
    texts = _texts()
    for text, (ids, ends) in zip(texts, own.encode(texts), strict=True):
        expected = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [1, *(p.id for p in expected), 2]
        assert ends[:-1].tolist() == [0, *(p.end for p in expected)]
        assert own.decode(ids) == library.decode(ids.tolist())
    draw = random.Random(2)
    for _ in range(500):  # among them bytes that make no character
        ids = [draw.choice([0, 1, 2, draw.randrange(3, 259), draw.randrange(32000)]) for _ in range(draw.randint(0, 8))]
        assert own.decode(np.array(ids, "<u4")) == library.decode(ids)


def test_encoded_table(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Two words", "x"), (3, "Two words", "x"), (4, "é" * 50_000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    found = decode_texts(encode_texts(frame, read_model(_model_path())), read_model(_model_path())).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=_model_path())
    assert sorted((r["doc_id"], tuple(np.frombuffer(r["piece_ids"], "<u4").tolist()), r["decoded_text"]) for r in found) == sorted(
        (i, tuple(library.encode(t or "", add_bos=True, add_eos=True)), t or "") for i, t, _ in rows)
    assert encode_texts(frame.limit(0), read_model(_model_path())).count() == 0


SCHEMA = "vec_id long, embedding array<float>, label int, rank int, row string, part string"


def _mined(rows: list[tuple]) -> list[tuple]:
    used = sorted((i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
                  if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v))
    found = []
    for at, (anchor, label, vector) in enumerate(used):
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, n, other)
                        for n, (i, other, v) in enumerate(used) if len(v) == len(vector))
        for positive, i, *_ in [s for s in scored if s[3] == label and s[2] != at][:5]:
            near = [s for s in scored if s[3] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            found += [(anchor, i, k, s[1], -positive, -s[0]) for k, s in enumerate(near, 1)]
    return sorted(found)


def test_hard_negatives(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 1, (4, 6))
    vectors = [(centres[i % 4] + draw.normal(0, 0.6, 6)).astype(np.float32).tolist() for i in range(260)]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    rows += [(300 + i, vectors[0], i % 2) for i in range(60)]  # many equal scores
    rows += [(400, None, 1), (405, vectors[1], None), (410, [None] * 6, 1), (415, [math.nan] * 6, 1), (420, [math.inf] * 6, 1),
             (425, vectors[2][:5], 1), (430, [0.0] * 6, 2), (7, vectors[7], 1)]
    frame = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(4)
    expected = _mined(rows)
    for sizes in ({}, {"block_rows": 40, "block_anchors": 9}):
        assert sorted(map(tuple, hard_negatives(usable_vectors(frame), "vec_id % 5 = 0", **sizes).collect())) == expected
    assert hard_negatives(usable_vectors(frame.limit(0)), "vec_id % 5 = 0").count() == 0


def test_search_stops_before_the_end_of_the_lists():
    from tillwise.llm.hard_negatives import ScoreLists

    draw = np.random.default_rng(4)
    vectors = np.sort(draw.integers(0, 1000, (5000, 2)), axis=0)  # the best rows lead both lists
    lists = ScoreLists(vectors)
    met = []
    lists.met = lambda anchor, depth, real=lists.met: met.append(depth) or real(anchor, depth)
    found = list(lists.best(np.array([[3, 2]]), lambda a: np.ones(5000, bool), [np.array([[-np.inf, np.inf]])], 3))
    scores = vectors @ [3, 2]
    assert found[0][3].tolist() == sorted(scores.tolist())[:-4:-1] and max(met) < 100


def _audited(rows: list[tuple], labels: dict) -> dict:
    first: dict = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    parts: dict = {}
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {name for name, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search("[#$%&*|]", text), first[text] < i), strict=True) if fails}
        parts.setdefault(source or "", []).append((failed, *labels.get(i, (0, 0))))
    found = {}
    for part, documents in parts.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = documents
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                removed_by[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[0] for d in documents) - len(gone), sum(d[0] == {name} for d in documents),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for (of, order, step), counts in found.items():
            if of == part:
                counts.append(removed_by[order[step - 1]])
    return {key: tuple(counts) for key, counts in found.items()}


def test_filter_interactions(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 199, 200, 260, 900]))) for _ in range(60)]
    opening = "The same long opening of many texts. " * 30
    texts += [opening + t for t in texts[:30]] + [t.replace("w1", "W") for t in texts[:20]] + [t + " #" for t in texts[:20]]
    texts += ["w " * 300, "A" * 3000, "a" * 3000 + "b", None, "", "", " ", "é" * 10, "É" * 10]
    texts += draw.choices(texts, k=60) + [opening] * 40
    rows = [(i * 7 % 1009, t, draw.choice(["a", "b", None, ""])) for i, t in enumerate(texts)]
    labels = {i: (draw.randint(0, 1), draw.randint(0, 1)) for i, *_ in rows if i % 3}
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, mask int, range string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_interactions(frame.repartition(5), marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _audited(rows, labels) and len(found) == 3 * 600
    assert filter_interactions(frame.limit(0), marks).count() == 0


def test_text_ranges_are_split_where_many_texts_begin_alike(spark):
    rows = [(i, "x" * 100 + f"{i:03}" * 20) for i in range(200)] + [(i, "y" * 100) for i in range(200, 400)]
    sizes = with_text_ranges(spark.createDataFrame(rows, "doc_id long, text string"), 16).groupBy("range").count().collect()
    assert sorted(r["count"] for r in sizes)[-2:] == [1, 200]  # equal texts stay together


def test_rows_meet_nothing_while_long_common_beginnings_are_split(spark, capsys):
    rows = [(i, "x" * 5000 + f"{i:03}") for i in range(200)]
    ranged = with_text_ranges(spark.createDataFrame(rows, "doc_id long, text string"), 16)
    ranged.explain()
    assert "Join" not in capsys.readouterr().out and ranged.select("range").distinct().count() == 200


def test_trie_tells_texts_apart():
    draw = random.Random(6)
    texts = ["".join(draw.choices("ab", k=draw.randint(0, 12))) for _ in range(2000)]
    trie = TextTrie()
    for i, text in enumerate(texts):
        trie.terminal(text).append(i)
    assert sorted(trie.terminals()) == sorted([i for i, t in enumerate(texts) if t == text] for text in set(texts))
