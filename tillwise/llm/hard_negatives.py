"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors meet all rows in blocks of bounded size, each block with a bounded part of the anchors. Inside a
block the best rows are found with Fagin's threshold algorithm. The block's rows are listed once per
dimension in the order of that component. For an anchor, the lists are read from the end that its component's
sign favours, and the rows met are scored in full. No row further down can score more than the threshold,
the score of a row made of the components reached; when that falls strictly below the last result wanted,
the rest is not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.tables import kept

SCALE = 256
_STEPS = 24


class ScoreLists:
    """Rows of a block with their sorted lists. Rows are in the order that settles equal scores."""

    def __init__(self, vectors: np.ndarray):
        # Products of doubles are exact as long as no sum reaches 2 ** 53.
        largest = float(np.abs(vectors).max(initial=0))
        self.kind = np.float64 if largest * largest * max(vectors.shape[1], 1) < 2.0 ** 52 else np.int64
        self.vectors = vectors.astype(self.kind)
        self.largest = largest
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        # Places in the lists at which the threshold is looked at, ever further apart.
        self.depths = np.unique(np.geomspace(1, max(len(vectors), 1), _STEPS).astype(int)) if len(vectors) else np.zeros(0, int)
        ordered = np.take_along_axis(self.vectors, self.lists, axis=0)
        self.low, self.high = ordered[self.depths - 1], ordered[len(vectors) - self.depths]

    def thresholds(self, anchors: np.ndarray) -> np.ndarray:
        """For each anchor and depth, the highest score that a row not yet met there can have."""
        return np.maximum(anchors, 0) @ self.high.T + np.minimum(anchors, 0) @ self.low.T

    def met(self, anchor: np.ndarray, depth: int) -> np.ndarray:
        """Rows among the first ``depth`` of any of an anchor's lists."""
        seen = np.zeros(len(self.vectors), bool)
        seen[self.lists[-depth:, anchor > 0]] = True
        seen[self.lists[:depth, anchor < 0]] = True
        return np.flatnonzero(seen)

    def best(self, anchors: np.ndarray, allowed, windows: list[np.ndarray], count: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(anchor, window, rows, scores): for each anchor and each of its score ranges (lowest and highest score,
        both included), the ``count`` best rows among those that ``allowed(anchor)`` marks."""
        anchors = anchors.astype(np.int64 if np.abs(anchors).max(initial=0) * self.largest * max(anchors.shape[1], 1) >= 2.0 ** 52
                                 else self.kind)
        limits = self.thresholds(anchors)
        full = []
        for a, anchor in enumerate(anchors):
            # A depth can only be the last one if its threshold is below the top of every range.
            step = int(np.searchsorted(-limits[a], -windows[a][:, 1].min(), "right")) if len(windows[a]) else len(self.depths)
            while step < len(self.depths) and self.depths[step] * anchors.shape[1] < len(self.vectors):
                rows = self.met(anchor, self.depths[step])
                found = _ranges(rows, self.vectors[rows] @ anchor, allowed(a)[rows], windows[a], count)
                if all(limits[a, step] < (scores[-1] if len(scores) == count else low)
                       for (_, scores), (low, _) in zip(found, windows[a], strict=True)):
                    yield from ((a, w, *rows_scores) for w, rows_scores in enumerate(found))
                    break
                step += 2
            else:
                if len(windows[a]):
                    full.append(a)
        # The others would meet nearly all rows: these are scored together.
        every = np.arange(len(self.vectors))
        for at in range(0, len(full), 64):
            part = full[at:at + 64]
            for a, scores in zip(part, anchors[part] @ self.vectors.T, strict=True):
                for w, rows_scores in enumerate(_ranges(every, scores, allowed(a), windows[a], count)):
                    yield a, w, *rows_scores


def _ranges(rows: np.ndarray, scores: np.ndarray, allowed: np.ndarray, windows: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``count`` best allowed rows within each score range, earlier rows first among equal scores."""
    some = np.flatnonzero(allowed & (scores >= windows[:, 0].min()) & (scores <= windows[:, 1].max()))
    some = some[np.argsort(-scores[some], kind="stable")]
    falling = -scores[some]
    found = []
    for low, high in windows:
        begin = np.searchsorted(falling, -high, "left")
        part = some[begin:min(begin + count, np.searchsorted(falling, -low, "right"))]
        found.append((rows[part], scores[part]))
    return found


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a group, all of one length."""
    values = table.column("vector").combine_chunks().flatten().to_numpy().astype(np.int64)
    return values.reshape(table.num_rows, -1) if table.num_rows else values.reshape(0, 0)


def _positives(count: int):
    def search(_, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        keys, others = anchors.column("row").to_numpy(), rows.column("row").to_numpy()
        everything = np.array([[-np.inf, np.inf]])
        out = []
        if len(keys) and len(others):
            for a, _, found, scores in ScoreLists(_matrix(rows)).best(
                    _matrix(anchors), lambda a: others != keys[a], [everything] * len(keys), count):
                out += [(keys[a], r, s) for r, s in zip(found.tolist(), scores.tolist(), strict=True)]
        at = np.array([a for a, *_ in out], np.int64), [r for _, r, _ in out]
        ids = rows.column("vec_id").to_numpy()[at[1]] if out else np.zeros(0, np.int64)
        twins = others[at[1]] if out else np.zeros(0, np.int64)
        return pa.table({"row": at[0], "positive_row": twins, "positive_id": ids, "positive_score": np.array([int(s) for *_, s in out], np.int64)})
    return search


def _negatives(count: int, low: int, high: int):
    def search(_, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        keys, labels = anchors.column("row").to_pylist(), rows.column("label").to_numpy()
        own, wanted = anchors.column("label").to_numpy(), anchors.column("scores").to_pylist()
        out = []
        if keys and len(labels):
            # low * p <= 100 * n <= high * p, for whole numbers n
            windows = [np.array([(-(-low * p // 100), high * p // 100) for p in scores], np.int64).reshape(-1, 2) for scores in wanted]
            ids = rows.column("vec_id").to_numpy()
            for a, w, found, scores in ScoreLists(_matrix(rows)).best(_matrix(anchors), lambda a: labels != own[a], windows, count):
                out += [(keys[a], w, i, int(s)) for i, s in zip(ids[found].tolist(), scores.tolist(), strict=True)]
        columns = list(zip(*out, strict=True)) or [[], [], [], []]
        return pa.table({name: pa.array(values, pa.int64()) for name, values in
                         zip(["row", "place", "negative_id", "negative_score"], columns, strict=True)})
    return search


def usable_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, label, vector): rows with an id, a label and a vector of finite numbers, these scaled to whole numbers.

    Components are multiplied by 256 and rounded down. Vectors with one beyond 2 ** 24 are left out as well,
    because their scores might not fit a long.
    """
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < 2.0 ** 24 / SCALE), F.lit(False)))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.cast("array<int>").alias("vector"))


def hard_negatives(vectors: DataFrame, anchors: str | Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, block_rows: int = 8192, block_anchors: int = 4096) -> DataFrame:
    """The best rows of other labels for anchors and their positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (see ``usable_vectors``). ``anchors`` is a condition on
    its rows. An anchor's positives are its ``positives`` best other rows of the same label. For each, the result has the
    ``negatives`` best rows of other labels that score ``low`` to ``high`` percent of the positive's score: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``. Scores are inner products;
    of equal ones the smaller id comes first. Positives without such rows are absent, and so is everything if the table is empty.

    Rows that repeat an id are rows of their own. Only vectors of the same length are compared. The work is the number
    of anchors times that of the rows; a block's rows are copied once per ``block_anchors`` anchors, and anchors once per block.
    """
    every = kept(vectors.select("vec_id", "label", "vector", F.expr(anchors) if isinstance(anchors, str) else anchors).toDF(
        "vec_id", "label", "vector", "is_anchor").withColumn("row", F.monotonically_increasing_id()), "vectors")
    n_rows, n_anchors = every.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, parts = -(-n_rows // block_rows) or 1, -(-n_anchors // block_anchors) or 1

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    size = F.size("vector").alias("size")
    # New columns, so that anchors and rows, which come from one table, can meet by name.
    chosen = every.where("is_anchor").select(*(F.col(c).alias(c) for c in ("row", "vec_id", "label", "vector")),
                                             F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part"))
    listed = every.drop("is_anchor").withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).select(
        "*", size, numbers(parts).alias("part"))

    def searched(anchor_rows: DataFrame, key: list[str], search, schema: str) -> DataFrame:
        meeting = anchor_rows.select("*", size, numbers(blocks).alias("block"))
        return meeting.groupBy(*key).cogroup(listed.groupBy(*key)).applyInArrow(search, schema)

    def first(order: list[Column], within: list[str], count: int, frame: DataFrame) -> DataFrame:
        return frame.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order))).where(F.col("rank") <= count)

    found = searched(chosen.select("row", "label", "vector", "part"), ["label", "size", "block", "part"], _positives(positives),
                     "row long, positive_row long, positive_id long, positive_score long")
    pairs = kept(first([F.desc("positive_score"), F.col("positive_id"), F.col("positive_row")], ["row"], positives, found), "positives")
    scores = pairs.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))),
                                                  lambda x: x["positive_score"]).alias("scores"))
    wanted = chosen.select("row", "vec_id", "label", "vector", "part").join(scores, "row")
    near = searched(wanted.drop("vec_id"), ["size", "block", "part"], _negatives(negatives, low, high),
                    "row long, place long, negative_id long, negative_score long")
    best = first([F.desc("negative_score"), F.col("negative_id")], ["row", "place"], negatives, near)
    return best.join(pairs.select("row", (F.col("rank") - 1).alias("place"), "positive_id", "positive_score"), ["row", "place"]).join(
        chosen.select("row", F.col("vec_id").alias("anchor_id")), "row").select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
