"""Binary classification: an L2 logistic regression fit and the evaluation tables.

The model is MLlib's ``LogisticRegression``: ``regParam = 1 / n`` without
internal standardisation makes its objective ``mean log-loss + |w|^2 / (2n)``,
i.e. ``sum of log-losses + |w|^2 / 2`` divided by n, with the intercept
unpenalised. Evaluation tables come from grouped counts; curve points use
range-partitioned running totals, never a single-partition window.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.ordering import running_totals, with_neighbours


def fit_logistic(train: DataFrame, features: list[str], label: str, c: float = 1.0):
    """L2-penalised logistic regression minimising ``|w|^2 / 2 + C * sum(log-loss)``."""
    n = train.count()
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(train)
    lr = LogisticRegression(featuresCol="_features", labelCol=label, regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-12)
    return lr.fit(vec.withColumn(label, F.col(label).cast("double")))


def score_logistic(model, df: DataFrame, features: list[str],
                   probability: str = "probability", predicted: str = "predicted") -> DataFrame:
    """Adds the probability of class 1 and the predicted class (probability > 0.5)."""
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(df)
    out = model.transform(vec)
    p1 = vector_to_array(F.col("probability")).getItem(1)
    keep = [c for c in df.columns if c != probability]
    return out.select(*keep, p1.alias("_p")).withColumnRenamed("_p", probability).withColumn(
        predicted, (F.col(probability) > 0.5).cast("int"))


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Counts per (actual, predicted) pair of {0, 1}, zero cells included."""
    spark = df.sparkSession
    counts = {(r[0], r[1]): r[2] for r in df.groupBy(actual, predicted).count().collect()}
    rows = [(a, p, counts.get((a, p), 0)) for a in (0, 1) for p in (0, 1)]
    return spark.createDataFrame(rows, "actual int, predicted int, count bigint")


def classification_report(cm: dict[tuple[int, int], int]) -> list[tuple]:
    """Precision, recall, F1 and support per class with macro and weighted means."""
    def div(a, b):
        return a / b if b else 0.0
    rows, stats = [], []
    total = sum(cm.values())
    for k in (0, 1):
        tp = cm.get((k, k), 0)
        fp = cm.get((1 - k, k), 0)
        fn = cm.get((k, 1 - k), 0)
        p, r = div(tp, tp + fp), div(tp, tp + fn)
        f1 = div(2 * p * r, p + r)
        support = tp + fn
        stats.append((p, r, f1, support))
        rows.append((f"class_{k}", p, r, f1, support))
    rows.append(("macro", *[sum(s[i] for s in stats) / 2 for i in range(3)], total))
    rows.append(("weighted", *[div(sum(s[i] * s[3] for s in stats), total) for i in range(3)],
                 total))
    return rows


def roc_points(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC curve from the highest threshold down; collinear intermediate points dropped;
    starts at (0, 0) with an infinite threshold. Columns point, threshold, fpr, tpr."""
    spark = df.sparkSession
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"),
                    F.count_if(F.col(label) == 0).alias("n")).first()
    pos, neg = counts["p"], counts["n"]
    per = (df.groupBy(F.col(score).alias("threshold"))
           .agg(F.count_if(F.col(label) == 1).alias("tp"),
                F.count_if(F.col(label) == 0).alias("fp")))
    cum = running_totals(per, [F.col("threshold").desc()], ["tp", "fp"])
    pts = cum.select("position", "threshold",
                     (F.col("cum_fp") / F.lit(neg) if neg else F.lit(None).cast("double"))
                     .alias("fpr"),
                     (F.col("cum_tp") / F.lit(pos) if pos else F.lit(None).cast("double"))
                     .alias("tpr"),
                     "cum_fp", "cum_tp")
    nb = with_neighbours(pts, "position", ["cum_fp", "cum_tp"])
    # The first threshold's neighbour is the origin.
    fp_step = F.col("cum_fp") - F.coalesce("prev_cum_fp", F.lit(0))
    tp_step = F.col("cum_tp") - F.coalesce("prev_cum_tp", F.lit(0))
    corner = (fp_step * (F.col("next_cum_tp") - F.col("cum_tp"))
              != tp_step * (F.col("next_cum_fp") - F.col("cum_fp")))
    kept = nb.where(F.col("next_cum_fp").isNull() | corner)
    kept = kept.select("position", "threshold", "fpr", "tpr")
    start = spark.createDataFrame([(0, float("inf"), 0.0, 0.0)],
                                  "position long, threshold double, fpr double, tpr double")
    curve = start.unionByName(kept).withColumn("_one", F.lit(1))
    numbered = running_totals(curve, [F.col("position").asc()], ["_one"], position="_point")
    return numbered.select(F.col("_point").cast("int").alias("point"), "threshold", "fpr", "tpr")


def roc_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Probability that a random positive outscores a random negative, ties counting half;
    None when only one class is present."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("p"),
                    F.count_if(F.col(label) == 0).alias("n")).first()
    pos, neg = counts["p"], counts["n"]
    if not pos or not neg:
        return None
    per = (df.groupBy(F.col(score).alias("t"))
           .agg(F.count_if(F.col(label) == 1).alias("tp"),
                F.count_if(F.col(label) == 0).alias("fp")))
    cum = running_totals(per, [F.col("t").desc()], ["tp"])
    above = F.col("cum_tp") - F.col("tp")
    total = cum.agg(F.sum(F.col("fp") * (above + F.col("tp") / 2.0))).first()[0]
    return float(total) / (pos * neg)


def report_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "label string, precision double, recall double, f1 double, support bigint")
