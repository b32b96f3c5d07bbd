"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_frames_match, data_dir, run_sql, to_pandas
from tillwise.plans import baskets, campaigns, features, lines, products, profiling, reports

CASES = [
    (lines.load_order_lines, lines.LOAD_ORDER_LINES_SQL),
    (lines.valid_sales_lines, lines.VALID_SALES_LINES_SQL),
    (lines.first_lines, lines.FIRST_LINES_SQL),
    (lines.line_bands, lines.LINE_BANDS_SQL),
    (lines.route_lines, lines.ROUTE_LINES_SQL),
    (lines.clean_lines_audit, lines.CLEAN_LINES_AUDIT_SQL),
    (lines.midpoint_split, lines.MIDPOINT_SPLIT_SQL),
    (lines.country_name_mapping, lines.COUNTRY_NAME_MAPPING_SQL),
    (lines.late_line_report, lines.LATE_LINE_REPORT_SQL),
    (lines.top_country_lines, lines.TOP_COUNTRY_LINES_SQL),
    (reports.sales_kpis, reports.SALES_KPIS_SQL),
    (reports.revenue_by_country, reports.REVENUE_BY_COUNTRY_SQL),
    (reports.country_metrics_top10, reports.COUNTRY_METRICS_TOP10_SQL),
    (reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    (reports.country_summary, reports.COUNTRY_SUMMARY_SQL),
    (reports.product_summary, reports.PRODUCT_SUMMARY_SQL),
    (reports.product_summary_top25, reports.PRODUCT_SUMMARY_TOP25_SQL),
    (reports.region_report, reports.REGION_REPORT_SQL),
    (reports.top_market_bars, reports.TOP_MARKET_BARS_SQL),
    (reports.sales_enriched, reports.SALES_ENRICHED_SQL),
    (reports.territory_revenue, reports.TERRITORY_REVENUE_SQL),
    (reports.europe_territory_revenue, reports.EUROPE_TERRITORY_REVENUE_SQL),
    (reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    (reports.top_countries_by_avg_line, reports.TOP_COUNTRIES_BY_AVG_LINE_SQL),
    (reports.top5_country_share, reports.TOP5_COUNTRY_SHARE_SQL),
    (reports.top3_markets, reports.TOP3_MARKETS_SQL),
    (reports.product_return_rates, reports.PRODUCT_RETURN_RATES_SQL),
    (reports.country_value_counts, reports.COUNTRY_VALUE_COUNTS_SQL),
    (profiling.dataset_overview, profiling.DATASET_OVERVIEW_SQL),
    (profiling.describe_measures, profiling.DESCRIBE_MEASURES_SQL),
    (profiling.iqr_outlier_filter, profiling.IQR_OUTLIER_FILTER_SQL),
    (profiling.iqr_outlier_audit, profiling.IQR_OUTLIER_AUDIT_SQL),
    (profiling.box_plot_stats, profiling.BOX_PLOT_STATS_SQL),
    (profiling.batch_means_report, profiling.BATCH_MEANS_REPORT_SQL),
    (profiling.missing_value_report, profiling.MISSING_VALUE_REPORT_SQL),
    (profiling.measure_correlations, profiling.MEASURE_CORRELATIONS_SQL),
    (profiling.measure_histograms, profiling.MEASURE_HISTOGRAMS_SQL),
    (profiling.revenue_normal_overlay, profiling.REVENUE_NORMAL_OVERLAY_SQL),
    (profiling.revenue_histogram_with_curve, profiling.REVENUE_HISTOGRAM_WITH_CURVE_SQL),
    (reports.top_country_report, reports.TOP_COUNTRY_REPORT_SQL),
    (baskets.match_returns_to_sales, baskets.MATCH_RETURNS_TO_SALES_SQL),
    (baskets.cross_sell_products, baskets.CROSS_SELL_PRODUCTS_SQL),
    (baskets.customer_offers, baskets.CUSTOMER_OFFERS_SQL),
    (campaigns.cohort_retention, campaigns.COHORT_RETENTION_SQL),
    (products.product_catalogue, products.PRODUCT_CATALOGUE_SQL),
    (products.forecast_product_demand, products.FORECAST_PRODUCT_DEMAND_SQL),
    (features.country_label_codes, features.COUNTRY_LABEL_CODES_SQL),
    (features.standardized_measures, features.STANDARDIZED_MEASURES_SQL),
    (features.minmax_measures, features.MINMAX_MEASURES_SQL),
    (features.customer_rfm, features.CUSTOMER_RFM_SQL),
    (features.batch_rfm, features.BATCH_RFM_SQL),
    (features.batch_rfm_standardized, features.BATCH_RFM_STANDARDIZED_SQL),
    (features.retention_features, features.RETENTION_FEATURES_SQL),
    (features.retention_class_balance, features.RETENTION_CLASS_BALANCE_SQL),
    (features.invoice_features, features.INVOICE_FEATURES_SQL),
    (features.country_expansion_scorecard, features.COUNTRY_EXPANSION_SCORECARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    actual = to_pandas(job(spark, d))
    expected = run_sql(d, sql)
    assert_frames_match(actual, expected, rel=1e-6, abs_=1e-6)
