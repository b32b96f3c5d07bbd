"""Customer segmentation jobs: k-means on standardised RFM, fixed Lloyd steps,
silhouettes, the batch report's clustering and its end-to-end run."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import segmentation as S
from tillwise.operators.cluster_sweep import fit_sweep, silhouettes
from tillwise.operators.features import standardize
from tillwise.plans.common import raw_lines
from tillwise.plans.features import batch_rfm_standardized_frame, customer_rfm_frame
from tillwise.plans.reports import _country_summary, product_summary_top25
from tillwise.session import work_root
from tillwise.sources.saved_tables import save_tables, saved_table

RFM = ["recency", "frequency", "monetary"]
RFM_Z = ["recency_z", "frequency_z", "monetary_z"]

_SUMMARY_SCHEMA = ("cluster int, frequency bigint, rms_std double, max_distance double, nearest_cluster int, centroid_distance double, "
                   "overall_r_square double, pseudo_f double, ccc double, "
                   + ", ".join(f"r_square_{c} double" for c in RFM) + ", " + ", ".join(f"{c}_mean double, {c}_sd double" for c in RFM))


def rfm_points(raw: DataFrame) -> DataFrame:
    """Customers with complete RFM as population z-scores (a constant measure gives 0)."""
    rfm = customer_rfm_frame(raw).dropna(subset=RFM)
    return standardize(rfm, RFM, ddof=0).select("customer_id", *RFM_Z)


def _persisted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised RFM points, checkpointed: iterative jobs then plan against a short
    lineage and restart from the checkpoint if an executor is lost."""
    return rfm_points(raw_lines(spark, data_dir)).checkpoint(eager=True)


def segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    if not 2 <= k <= 8:
        raise ValueError("k must lie between 2 and 8")
    labels, _ = S.kmeans(_persisted_points(spark, data_dir), RFM_Z, k, seed, checkpointed=True)
    return labels.select("customer_id", *RFM_Z, F.col("cluster").cast("int"))


def rfm_kmeans_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """K-means segments of standardised customer RFM; a local optimum where every
    customer is nearest its own cluster's mean and no single move lowers the
    within-cluster sum of squares."""
    return segments(spark, data_dir, k)


def segment_centres(labelled: DataFrame) -> DataFrame:
    """Mean standardised RFM and size of each segment of ``segments``."""
    return labelled.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in RFM_Z], F.count(F.lit(1)).alias("customers"))


def rfm_cluster_centres(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Mean standardised RFM and size of each customer segment."""
    return segment_centres(segments(spark, data_dir, k))


def kmeans_elbow(spark: SparkSession, data_dir: str, ks: range = range(1, 11)) -> DataFrame:
    """Within-cluster sum of squares of k-means on standardised customer RFM for each k."""
    fits = fit_sweep(_persisted_points(spark, data_dir), RFM_Z, ks)
    return spark.createDataFrame([(k, cost) for k, (_, cost) in fits.items()], "k int, wcss double")


def rfm_silhouette_sweep(spark: SparkSession, data_dir: str, ks: range = range(2, 9)) -> DataFrame:
    """Refits k-means for each k and scores it by mean silhouette over every customer."""
    points = _persisted_points(spark, data_dir)
    fits = fit_sweep(points, RFM_Z, ks)
    labelled = points.select("*", *[S.nearest(RFM_Z, centres)["idx"].alias(f"k{k}") for k, (centres, _) in fits.items()])
    costs = spark.createDataFrame([(f"k{k}", k, cost) for k, (_, cost) in fits.items()], "labelling string, k int, wcss double")
    scores = silhouettes(labelled, RFM_Z, [f"k{k}" for k in fits]) if fits else spark.createDataFrame(
        [], "labelling string, silhouette double, sampled long")
    return scores.join(costs, "labelling").select(
        "k", "silhouette", "wcss", F.when(F.col("silhouette").isNull(), 0).otherwise(F.col("sampled")).alias("sampled"),
        F.col("sampled").alias("customers"))


def lloyd_labels(spark: SparkSession, data_dir: str, centres: list[list[float]] | None = None,
                 steps: int = 10) -> DataFrame:
    pts = _persisted_points(spark, data_dir)
    if centres is None:
        start = pts.orderBy("customer_id").limit(4).collect()
        centres = [[r[c] for c in RFM_Z] for r in start]
    final = S.lloyd(pts, RFM_Z, centres, steps=steps)
    return S.assign(pts, RFM_Z, final)


def rfm_lloyd_steps(spark: SparkSession, data_dir: str,
                    centres: list[list[float]] | None = None, steps: int = 10) -> DataFrame:
    """Fixed k-means steps from given centres (default: the four smallest customer ids'
    points); each customer's nearest final centre and the distance to it."""
    return lloyd_labels(spark, data_dir, centres, steps).select("customer_id", "cluster",
                                                                "distance")


def rfm_lloyd_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the fixed-step clustering (null with one occupied cluster)."""
    return spark.createDataFrame([S.silhouette_mean(lloyd_labels(spark, data_dir), RFM_Z)],
                                 "silhouette double, customers bigint")


def rfm_silhouette_estimate(spark: SparkSession, data_dir: str,
                            sample_size: int = 4000) -> DataFrame:
    """Mean silhouette of the fixed-step clustering from a sample scored against all points."""
    labels = lloyd_labels(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    sil, sampled, n = S.silhouette_sampled(labels, RFM_Z, sample_size=sample_size)
    labels.unpersist()
    return spark.createDataFrame([(sil, sampled, n)],
                                 "silhouette double, sampled bigint, customers bigint")


def rfm_lloyd_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled recency, frequency and spend (2 decimals, half to even) per cluster."""
    labels = lloyd_labels(spark, data_dir).select("customer_id", "cluster")
    rfm = customer_rfm_frame(raw_lines(spark, data_dir))
    return (labels.join(rfm, "customer_id")
            .groupBy("cluster").agg(*[F.bround(F.avg(c), 2).alias(c) for c in RFM],
                                    F.count(F.lit(1)).alias("customers")))


def batch_clusters_frame(raw: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    pts = batch_rfm_standardized_frame(raw).dropna(subset=RFM).checkpoint(eager=True)
    labels, _ = S.kmeans(pts, RFM, k, max_rounds=max_rounds, checkpointed=True)
    return labels.select("customer_id", *RFM, (F.col("cluster") + 1).cast("int").alias("cluster"),
                         "distance")


def batch_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most four clusters (numbered from 1, at most 100 rounds) of the batch report's
    standardised customer RFM, with each customer's distance to its centre."""
    return batch_clusters_frame(raw_lines(spark, data_dir))


def batch_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, spread, farthest member, nearest cluster, R-squared, pseudo F and cubic
    clustering criterion of the batch report's clustering."""
    clusters = batch_clusters_frame(raw_lines(spark, data_dir)).persist(
        StorageLevel.MEMORY_AND_DISK)
    report = S.cluster_report(clusters, RFM)
    clusters.unpersist()
    return spark.createDataFrame(report.astype(object).where(report.notna(), None).values.tolist(), _SUMMARY_SCHEMA)


def batch_cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each customer cluster of the batch report, and the mean and standard deviation of its standardised values."""
    return S.cluster_means(batch_clusters_frame(raw_lines(spark, data_dir)), RFM).select(
        "cluster", "customers", *[f"{c}_mean" for c in RFM], *[f"{c}_sd" for c in RFM])


def batch_cluster_report_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared, pseudo F, expected R-squared and cubic clustering criterion of the batch
    report's clustering as a whole."""
    clusters = batch_clusters_frame(raw_lines(spark, data_dir)).checkpoint(eager=True)
    return spark.createDataFrame(
        [S.clustering_figures(clusters, RFM)],
        "customers bigint, clusters int, r_squared double, pseudo_f double, expected_r_squared double, ccc double")


def batch_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Runs the batch report end to end and saves its tables in ``out_dir`` (default: ``batch_report``
    under the shared work folder). All three replace those of the run before at once.

    Saves the country summary, the first 25 rows of the product summary and the
    customer clusters; returns the saved country summary. See ``sources.saved_tables`` for reading them.
    """
    out = out_dir or f"{work_root(spark)}/batch_report"
    save_tables(spark, out, {
        "country_summary": _country_summary(spark, data_dir),
        "product_top25": product_summary_top25(spark, data_dir).drop("rank"),
        "customer_clusters": batch_clusters_frame(raw_lines(spark, data_dir))})
    return saved_table(spark, out, "country_summary")
