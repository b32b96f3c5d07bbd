"""Retention jobs: who buys again in the second half of the sales period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators import classification as C
from tillwise.operators.features import lookup, minmax_apply, minmax_params
from tillwise.operators.features import retention_features as period_features
from tillwise.plans.common import raw_lines
from tillwise.plans.features import customer_split_frame, sales_halves
from tillwise.session import kept, new_work_dir
from tillwise.sources.saved_tables import save_tables, saved_table

FEATURES = ["recency", "frequency", "total_revenue", "avg_revenue", "total_quantity",
            "avg_quantity", "country_code"]


def fitted(raw: DataFrame, seed: int = 10):
    """Scaled retention customers, the classifier and the scaling range of each feature.

    Features are min-max scaled with bounds fitted on training rows only and
    applied unclipped to test rows; the classifier is fitted on training rows.
    """
    split = customer_split_frame(raw, seed).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    params = minmax_params(train, FEATURES)
    scaled = minmax_apply(split.select("customer_id", "split", "returned",
                                       *[F.col(c).cast("double").alias(c) for c in FEATURES]),
                          params)
    model = C.fit_logistic(scaled.where(F.col("split") == "train"), FEATURES, "returned")
    return scaled, model, params


def scores_frame(raw: DataFrame, seed: int = 10) -> DataFrame:
    """Every retention customer's split, label, probability of returning and prediction."""
    scaled, model, _ = fitted(raw, seed)
    scored = C.score_logistic(model, scaled, FEATURES)
    return scored.select("customer_id", "split", F.col("returned").cast("int"), "probability",
                         F.col("predicted").cast("int"))


def retention_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the retention classifier on training customers and scores every customer."""
    return scores_frame(raw_lines(spark, data_dir))


def retention_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and weights of the retention classifier on its scaled features, with the range
    of each feature over training customers."""
    _, model, params = fitted(raw_lines(spark, data_dir))
    ranges = [[None if v is None else float(v) for v in params[c]] for c in FEATURES]
    return spark.createDataFrame(
        [("intercept", float(model.intercept), None, None)]
        + [(c, float(w), lo, hi) for c, w, (lo, hi) in zip(FEATURES, model.coefficients, ranges)],
        "term string, weight double, train_min double, train_max double")


def _test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (scores_frame(raw_lines(spark, data_dir)).where(F.col("split") == "test")
            .checkpoint(eager=True))


def retention_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class counts on test customers, zero cells included."""
    return C.confusion_matrix(_test_scores(spark, data_dir), "returned", "predicted")


def _cm(test: DataFrame) -> dict[tuple[int, int], int]:
    return {(r["actual"], r["predicted"]): r["count"] for r in C.confusion_matrix(test, "returned", "predicted").collect()}


def retention_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means."""
    return C.report_frame(spark, C.classification_report(_cm(_test_scores(spark, data_dir))))


def accuracy_f1(test: DataFrame) -> DataFrame:
    """Accuracy and support-weighted F1 of scored customers."""
    cm = _cm(test)
    total = sum(cm.values())
    weighted = [r for r in C.classification_report(cm) if r[0] == "weighted"][0]
    acc = (cm.get((0, 0), 0) + cm.get((1, 1), 0)) / total if total else None
    return test.sparkSession.createDataFrame([(acc, weighted[3], total)],
                                             "accuracy double, weighted_f1 double, test_size bigint")


def retention_accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted F1 on test customers."""
    return accuracy_f1(_test_scores(spark, data_dir))


def retention_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the retention probabilities on test customers."""
    return C.roc_points(_test_scores(spark, data_dir), "returned", "probability")


def retention_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve on test customers, beside the no-skill baseline 0.5."""
    auc = C.roc_auc(_test_scores(spark, data_dir), "returned", "probability")
    return spark.createDataFrame([(auc, 0.5)], "auc double, baseline double")


class RetentionModel:
    """A fitted retention classifier that can be saved and applied to the customers of another period.

    ``terms`` has one row per feature and one for the intercept (weight, training minimum and maximum), ``countries`` the
    training countries with their codes.
    """

    def __init__(self, terms: DataFrame, countries: DataFrame):
        self.terms, self.countries = terms, countries

    @classmethod
    def fit(cls, features: DataFrame) -> RetentionModel:
        """Fits the classifier on all rows of ``retention_features``."""
        features = features.checkpoint()
        params = minmax_params(features, FEATURES)
        scaled = minmax_apply(features.select("returned", *[F.col(c).cast("double").alias(c) for c in FEATURES]), params)
        model = C.fit_logistic(scaled, FEATURES, "returned")
        rows = [("intercept", float(model.intercept), None, None)] + [
            (c, float(w), *(None if v is None else float(v) for v in params[c])) for c, w in zip(FEATURES, model.coefficients, strict=True)]
        return cls(features.sparkSession.createDataFrame(rows, "term string, weight double, low double, high double"),
                   features.select("country", "country_code").distinct())

    def save(self, folder: str) -> None:
        save_tables(self.terms.sparkSession, folder, {"terms": self.terms, "countries": self.countries})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RetentionModel:
        return cls(saved_table(spark, folder, "terms"), saved_table(spark, folder, "countries"))

    def score(self, customers: DataFrame) -> DataFrame:
        """Adds ``country_code`` and ``probability``. A country unknown in training gets the number of training countries that sort before it,
        so known ones keep their codes. Scaled values may lie outside 0 to 1."""
        names = customers.select("country").distinct().join(self.countries, "country", "full")
        # One row per country name.
        before = Window.orderBy(F.col("country").cast("binary")).rowsBetween(Window.unboundedPreceding, -1)
        codes = names.select("country", F.count("country_code").over(before).cast("int").alias("country_code"))
        coded = lookup(customers, codes, "country", "country_code")
        z = F.lit(0.0)
        for t in self.terms.collect():
            if t["term"] == "intercept":
                z = z + F.lit(t["weight"])
            elif t["low"] is not None and t["high"] > t["low"]:
                z = z + F.lit(t["weight"]) * (F.col(t["term"]) - F.lit(t["low"])) / F.lit(t["high"] - t["low"])
        return coded.withColumn("probability", 1 / (1 + F.exp(-z)))


def next_period_return_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Chance that each customer of the second half of the sales period buys again afterwards, by what the first
    half's customers did. Saves the model in ``model_dir`` (default: a new folder under the shared work folder)."""
    halves = kept(sales_halves(raw_lines(spark, data_dir)), "halves")
    folder = model_dir or new_work_dir(spark, "retention_model")
    RetentionModel.fit(period_features(halves)).save(folder)
    # The second half takes the place of the first, and the end of the sales that of the midpoint.
    end = halves.agg(F.max("invoice_ts")).scalar()
    later = halves.where("half = 2").withColumn("half", F.lit(1)).withColumn("midpoint", end)
    return RetentionModel.load(spark, folder).score(period_features(later).drop("country_code", "returned")).select(
        "customer_id", *FEATURES[:-1], "country", "country_code", "probability")
