"""Check each SQL-expressible query against its reference SQL on regular, edge-case and empty tables."""

import pytest

from tallyloom.plans.catalog import queries as catalog
from tallyloom.plans.catalog import sql as catalog_sql
from tallyloom.plans.company import queries as company
from tallyloom.plans.company import sql as company_sql
from tallyloom.plans.films import queries as films
from tallyloom.plans.films import sql as films_sql
from tallyloom.plans.games import queries as games
from tallyloom.plans.games import sql as games_sql
from tallyloom.plans.population import queries as population
from tallyloom.plans.population import sql as population_sql
from tallyloom.plans.shop import queries as shop
from tallyloom.plans.shop import sql as shop_sql
from tests.comparison import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    shop.shop_analytics_run: shop_sql.SHOP_LEADERS_SQL,
    shop.user_order_summary: shop_sql.USER_ORDER_SUMMARY_SQL,
    shop.daily_sales_summary: shop_sql.DAILY_SALES_SUMMARY_SQL,
    shop.product_sales_ranking: shop_sql.PRODUCT_SALES_RANKING_SQL,
    shop.shop_headline_metrics: shop_sql.HEADLINE_METRICS_SQL,
    shop.shop_table_import: shop_sql.IMPORTED_PAYMENTS_SQL,
    shop.shop_external_warehouse: shop_sql.WAREHOUSE_AUDIT_SQL,
    shop.constraint_violations: shop_sql.CONSTRAINT_VIOLATIONS_SQL,
    shop.order_totals_refresh: shop_sql.REFRESHED_ORDERS_SQL,
    shop.payments_backfill: shop_sql.BACKFILLED_PAYMENTS_SQL,
    catalog.catalog_normalize: catalog_sql.FLAT_PRODUCTS_SQL,
    catalog.catalog_review_table: catalog_sql.FLAT_REVIEWS_SQL,
    catalog.catalog_kpis: catalog_sql.CATALOG_KPIS_SQL,
    catalog.catalog_insights_report: catalog_sql.INSIGHTS_REPORT_SQL,
    catalog.price_by_category: catalog_sql.PRICE_BY_CATEGORY_SQL,
    catalog.category_distribution: catalog_sql.CATEGORY_DISTRIBUTION_SQL,
    catalog.top_brands: catalog_sql.TOP_BRANDS_SQL,
    catalog.product_alerts: catalog_sql.PRODUCT_ALERTS_SQL,
    catalog.low_stock: catalog_sql.LOW_STOCK_SQL,
    catalog.stock_levels: catalog_sql.STOCK_LEVELS_SQL,
    catalog.price_segments: catalog_sql.PRICE_SEGMENTS_SQL,
    catalog.category_segment_ratings: catalog_sql.CATEGORY_SEGMENT_RATINGS_SQL,
    catalog.discount_segment_ratings: catalog_sql.DISCOUNT_SEGMENT_RATINGS_SQL,
    catalog.stock_by_availability: catalog_sql.STOCK_BY_AVAILABILITY_SQL,
    catalog.revenue_potential: catalog_sql.REVENUE_POTENTIAL_SQL,
    catalog.price_rating_terciles: catalog_sql.PRICE_RATING_TERCILES_SQL,
    catalog.reviews_with_products: catalog_sql.REVIEWS_WITH_PRODUCTS_SQL,
    catalog.most_reviewed_products: catalog_sql.MOST_REVIEWED_PRODUCTS_SQL,
    catalog.most_negative_products: catalog_sql.MOST_NEGATIVE_PRODUCTS_SQL,
    catalog.review_sentiment_by_rating: catalog_sql.SENTIMENT_BY_RATING_SQL,
    catalog.top_reviewers: catalog_sql.TOP_REVIEWERS_SQL,
    catalog.rating_comparison: catalog_sql.RATING_COMPARISON_SQL,
    catalog.rating_discrepancies: catalog_sql.RATING_DISCREPANCIES_SQL,
    catalog.category_performance: catalog_sql.CATEGORY_PERFORMANCE_SQL,
    catalog.brand_performance: catalog_sql.BRAND_PERFORMANCE_SQL,
    catalog.policy_impact: catalog_sql.POLICY_IMPACT_SQL,
    catalog.policy_warranty_matrix: catalog_sql.POLICY_WARRANTY_MATRIX_SQL,
    catalog.monthly_reviews: catalog_sql.MONTHLY_REVIEWS_SQL,
    catalog.review_activity_matrix: catalog_sql.REVIEW_ACTIVITY_SQL,
    catalog.cumulative_reviews: catalog_sql.CUMULATIVE_REVIEWS_SQL,
    catalog.catalog_profile: catalog_sql.CATALOG_PROFILE_SQL,
    catalog.catalog_describe: catalog_sql.CATALOG_DESCRIBE_SQL,
    catalog.product_correlations: catalog_sql.PRODUCT_CORRELATIONS_SQL,
    catalog.price_rating_trend: catalog_sql.PRICE_RATING_TREND_SQL,
    catalog.catalog_histograms: catalog_sql.CATALOG_HISTOGRAMS_SQL,
    catalog.category_box_stats: catalog_sql.CATEGORY_BOX_STATS_SQL,
    catalog.catalog_densities: catalog_sql.CATALOG_DENSITIES_SQL,
    films.rating_user_dimension: films_sql.RATING_USER_DIMENSION_SQL,
    films.top_rated_movies: films_sql.TOP_RATED_MOVIES_SQL,
    films.most_rated_movies: films_sql.MOST_RATED_MOVIES_SQL,
    films.genre_ratings: films_sql.GENRE_RATINGS_SQL,
    films.monthly_rating_trend: films_sql.MONTHLY_RATING_TREND_SQL,
    films.user_activity_rank: films_sql.USER_ACTIVITY_RANK_SQL,
    population.population_csv_repair: population_sql.REPAIRED_ROWS_SQL,
    population.population_reload: population_sql.RECORDS_SQL,
    population.population_repaired_reload: population_sql.RENUMBERED_RECORDS_SQL,
    population.population_apply_edits: population_sql.EDITED_RECORDS_SQL,
    population.population_edit_outcomes: population_sql.EDIT_OUTCOMES_SQL,
    population.population_search: population_sql.SEARCH_PAGES_SQL,
    population.population_record_lookup: population_sql.RECORD_LOOKUP_SQL,
    population.population_delete_where: population_sql.REMAINING_RECORDS_SQL,
    company.company_documents_load: company_sql.TYPED_DOCUMENTS_SQL,
    company.company_maintenance_run: company_sql.MAINTAINED_DOCUMENTS_SQL,
    company.employee_pay_report: company_sql.EMPLOYEE_PAY_REPORT_SQL,
    company.project_relations: company_sql.PROJECT_RELATIONS_SQL,
    company.named_parent_children: company_sql.NAMED_PARENT_CHILDREN_SQL,
    company.company_child_counts: company_sql.CHILD_COUNTS_SQL,
    games.game_missing_values: games_sql.MISSING_VALUES_SQL,
    games.game_numeric_features: games_sql.NUMERIC_FEATURES_SQL,
    games.game_label_codes: games_sql.LABEL_CODES_SQL,
    games.game_description_tfidf: games_sql.DESCRIPTION_TFIDF_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_regular_tables(spark, small_dir, query):
    assert (
        assert_matches_sql(
            query(spark, small_dir), small_dir, REFERENCE_SQL_BY_QUERY[query]
        )
        > 0
    )


@parametrize_queries
def test_edge_case_tables(spark, odd_dir, as_if_large, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL_BY_QUERY[query])


@parametrize_queries
def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(
        query(spark, empty_dir), empty_dir, REFERENCE_SQL_BY_QUERY[query]
    )
