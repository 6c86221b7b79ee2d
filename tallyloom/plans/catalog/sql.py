"""DuckDB reference queries for the catalog reports, independent of the Spark implementation."""

_REVIEWS_SUBQUERY = r"""(
    SELECT p.* EXCLUDE (review, rating), rating AS listed_rating,
           review.rating AS review_rating, review.comment_text, review.review_date,
           review.reviewer_name, review.reviewer_email,
           CASE WHEN regexp_full_match(review.review_date,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN TRY_CAST(review.review_date AS TIMESTAMPTZ) END AS reviewed_at,
           coalesce(regexp_matches(lower(review.comment_text),
               'not|bad|poor|terrible|awful|worst|disappointing|waste|useless'), false)
               AS is_negative
    FROM (
        SELECT product_id, title, category, brand, price, rating, return_policy,
               warranty_information, unnest(reviews) AS review,
               CAST(generate_subscripts(reviews, 1) AS INTEGER) AS review_no
        FROM catalog_products
    ) p)"""

_PRICE_SEGMENTS_SUBQUERY = """(
    SELECT *, CASE WHEN price <= 0 THEN NULL WHEN price <= 20 THEN 1 WHEN price <= 50 THEN 2
                   WHEN price <= 100 THEN 3 ELSE 4 END AS segment_order
    FROM catalog_products)"""

_MEASURES_SUBQUERY = """(
    SELECT product_id,
           unnest(['price', 'discount_percentage', 'rating', 'stock', 'weight',
                   'minimum_order_quantity', 'dimensions_width', 'dimensions_height',
                   'dimensions_depth']) AS measure,
           unnest([price, discount_percentage, rating, stock, weight, minimum_order_quantity,
                   dimensions.width, dimensions.height, dimensions.depth]::DOUBLE[]) AS v
    FROM (SELECT 1) LEFT JOIN catalog_products ON true)"""

FLAT_PRODUCTS_SQL = """
    SELECT * EXCLUDE (dimensions, meta, tags, images, thumbnail, reviews),
           dimensions.width AS dimensions_width, dimensions.height AS dimensions_height,
           dimensions.depth AS dimensions_depth, meta.created_at AS meta_created_at,
           meta.updated_at AS meta_updated_at, meta.barcode AS meta_barcode,
           meta.qr_code AS meta_qr_code,
           coalesce(list_aggregate(tags, 'string_agg', ', '), '') AS tags,
           coalesce(list_aggregate(images, 'string_agg', ', '), '') AS images, thumbnail
    FROM catalog_products"""

FLAT_REVIEWS_SQL = f"""
    SELECT product_id, review_rating AS rating, comment_text, review_date, reviewer_name,
           reviewer_email
    FROM {_REVIEWS_SUBQUERY}"""

RATING_COMPARISON_SQL = f"""
    SELECT product_id, listed_rating, avg(review_rating) AS avg_review_rating,
           round_even((listed_rating - avg(review_rating)) * 100, 0) / 100 AS rating_difference,
           price
    FROM {_REVIEWS_SUBQUERY} GROUP BY product_id, listed_rating, price"""

RATING_DISCREPANCIES_SQL = f"""
    SELECT product_id, title, listed_rating, avg_review_rating, rating_difference
    FROM ({RATING_COMPARISON_SQL}) JOIN catalog_products USING (product_id)
    WHERE abs(rating_difference) > 1
    QUALIFY rank() OVER (ORDER BY rating_difference DESC) <= 5"""

CATALOG_KPIS_SQL = f"""
    WITH largest AS (
        SELECT category, count(*) AS n FROM catalog_products GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
    )
    SELECT coalesce(sum(price * stock), 0) AS inventory_value,
           avg(discount_percentage) AS avg_discount, avg(price) AS avg_price,
           min(price) AS min_price, max(price) AS max_price, avg(rating) AS avg_listed_rating,
           count(*) FILTER (stock < 10) AS restock_count, count(*) AS total_products,
           count(*) FILTER (len(reviews) > 0) AS with_reviews,
           count(*) FILTER (coalesce(len(reviews), 0) = 0) AS without_reviews,
           count(DISTINCT category) AS category_count, count(DISTINCT brand) AS brand_count,
           (SELECT category FROM largest) AS top_category,
           coalesce((SELECT n FROM largest), 0) AS top_category_count,
           (SELECT count(*) FROM {_REVIEWS_SUBQUERY}) AS total_reviews,
           avg(coalesce(len(reviews), 0)) AS reviews_per_product,
           (SELECT avg(review_rating) FROM {_REVIEWS_SUBQUERY}) AS avg_review_rating,
           (SELECT 100 * avg(is_negative::INTEGER) FROM {_REVIEWS_SUBQUERY}) AS negative_pct,
           (SELECT avg(abs(rating_difference)) FROM ({RATING_COMPARISON_SQL})) AS avg_rating_gap
    FROM catalog_products"""

CATEGORY_PERFORMANCE_SQL = f"""
    SELECT *, CASE position WHEN 1 THEN 'best' WHEN count(*) OVER () THEN 'worst' END AS verdict
    FROM (
        SELECT category, count(*) AS review_count, count(review_rating) AS rated_count,
               round_even(avg(review_rating) * 100, 0) / 100 AS avg_rating, avg(price) AS avg_price,
               row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, category)::INTEGER
                   AS position,
               row_number() OVER (ORDER BY rated_count DESC, category)::INTEGER AS volume_position
        FROM {_REVIEWS_SUBQUERY} GROUP BY category
    )"""

PRODUCT_ALERTS_SQL = """
    SELECT alert, product_id, title, category, price, discount_percentage, rating, stock FROM (
        SELECT *, unnest([
            CASE WHEN stock < 20 THEN 'low_stock' END,
            CASE WHEN stock < 10 THEN 'restock' END,
            CASE WHEN discount_percentage > 15 AND rating < 3 THEN 'discounted_poor' END,
            CASE WHEN price > (SELECT quantile_cont(price, 0.75) FROM catalog_products)
                      AND rating < 3 THEN 'overpriced' END,
            CASE WHEN stock > (SELECT quantile_cont(stock, 0.75) FROM catalog_products)
                 THEN 'overstocked' END,
            CASE WHEN coalesce(len(reviews), 0) = 0 THEN 'unreviewed' END]) AS alert
        FROM catalog_products
    ) WHERE alert IS NOT NULL"""

MOST_NEGATIVE_PRODUCTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, title)::INTEGER AS position, title,
           count(*) AS negative_count
    FROM {_REVIEWS_SUBQUERY} WHERE is_negative GROUP BY title QUALIFY position <= 5"""

INSIGHTS_REPORT_SQL = f"""
    SELECT replace(alert, 'overstocked', 'overstock') AS section,
           row_number() OVER (
               PARTITION BY alert
               ORDER BY CASE alert WHEN 'restock' THEN stock WHEN 'overstocked' THEN -stock END,
                        product_id)::INTEGER AS position,
           title AS subject, CASE alert WHEN 'overpriced' THEN price ELSE stock END AS figure
    FROM ({PRODUCT_ALERTS_SQL}) WHERE alert IN ('restock', 'overpriced', 'overstocked')
    QUALIFY position <= 5
    UNION ALL
    SELECT 'discrepancy', row_number() OVER (ORDER BY rating_difference DESC, product_id)::INTEGER,
           title, rating_difference
    FROM ({RATING_DISCREPANCIES_SQL})
    UNION ALL
    SELECT 'negative', * FROM ({MOST_NEGATIVE_PRODUCTS_SQL})
    UNION ALL
    SELECT 'category', position, category, avg_rating FROM ({CATEGORY_PERFORMANCE_SQL})"""

PRICE_BY_CATEGORY_SQL = """
    SELECT category, avg(price) AS price_mean, median(price) AS price_median,
           min(price) AS price_min, max(price) AS price_max,
           avg(discount_percentage) AS discount_mean, coalesce(sum(stock), 0)::BIGINT AS stock_sum,
           avg(weight) AS weight_mean,
           avg(dimensions.width * dimensions.height * dimensions.depth) AS volume_mean
    FROM catalog_products GROUP BY category"""

CATEGORY_DISTRIBUTION_SQL = """
    SELECT *, CASE WHEN count_position <= 8 THEN
                  100 * product_count / sum(product_count) OVER (PARTITION BY count_position <= 8)
              END AS top8_share_pct
    FROM (
        SELECT category, count(*) AS product_count, coalesce(sum(stock), 0)::BIGINT AS total_stock,
               row_number() OVER (ORDER BY product_count DESC, category)::INTEGER AS count_position,
               row_number() OVER (ORDER BY total_stock DESC, category)::INTEGER AS stock_position
        FROM catalog_products GROUP BY category
    )"""

TOP_BRANDS_SQL = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, brand)::INTEGER AS position, brand,
           count(*) AS product_count
    FROM catalog_products WHERE brand IS NOT NULL GROUP BY brand QUALIFY position <= 10"""

LOW_STOCK_SQL = """
    SELECT row_number() OVER (ORDER BY stock, product_id) AS position, product_id, title, stock,
           category, price
    FROM catalog_products WHERE stock < 20"""

STOCK_LEVELS_SQL = """
    SELECT product_id, price, discount_percentage, stock,
           ['Critical', 'Low', 'Medium', 'High'][level_order] AS stock_level, level_order
    FROM (
        SELECT *, CASE WHEN stock BETWEEN 1 AND 20 THEN 1 WHEN stock BETWEEN 21 AND 50 THEN 2
                       WHEN stock BETWEEN 51 AND 100 THEN 3 WHEN stock > 100 THEN 4
                  END AS level_order
        FROM catalog_products
    )"""

PRICE_SEGMENTS_SQL = f"""
    SELECT price_segment, segment_order, count(product_id) AS product_count,
           coalesce(sum(stock), 0)::BIGINT AS total_stock, avg(rating) AS avg_rating,
           100 * count(product_id) / nullif(sum(count(product_id)) OVER (), 0) AS share_pct
    FROM (VALUES ('Budget', 1), ('Mid-range', 2), ('Premium', 3), ('Luxury', 4))
         AS segments(price_segment, segment_order)
    LEFT JOIN {_PRICE_SEGMENTS_SUBQUERY} USING (segment_order) GROUP BY price_segment, segment_order"""

CATEGORY_SEGMENT_RATINGS_SQL = f"""
    SELECT category, coalesce(avg(rating) FILTER (segment_order = 1), 0) AS budget,
           coalesce(avg(rating) FILTER (segment_order = 2), 0) AS mid_range,
           coalesce(avg(rating) FILTER (segment_order = 3), 0) AS premium,
           coalesce(avg(rating) FILTER (segment_order = 4), 0) AS luxury
    FROM {_PRICE_SEGMENTS_SUBQUERY} GROUP BY category"""

DISCOUNT_SEGMENT_RATINGS_SQL = f"""
    SELECT discount_band, band_order, avg(rating) FILTER (segment_order = 1) AS budget,
           avg(rating) FILTER (segment_order = 2) AS mid_range,
           avg(rating) FILTER (segment_order = 3) AS premium,
           avg(rating) FILTER (segment_order = 4) AS luxury
    FROM (VALUES ('0-5%', 1, 0, 5), ('5-10%', 2, 5, 10), ('10-15%', 3, 10, 15),
                 ('15-20%', 4, 15, 20), ('20%+', 5, 20, 'infinity'::DOUBLE))
         AS bands(discount_band, band_order, low, high)
    LEFT JOIN {_PRICE_SEGMENTS_SUBQUERY} ON discount_percentage > low AND discount_percentage <= high
    GROUP BY discount_band, band_order"""

STOCK_BY_AVAILABILITY_SQL = """
    WITH known AS (SELECT * FROM catalog_products WHERE availability_status IS NOT NULL)
    SELECT category, availability_status, coalesce(sum(stock), 0)::BIGINT AS total_stock
    FROM (
        SELECT DISTINCT category,
               unnest((SELECT list(DISTINCT availability_status) FROM known)) AS availability_status
        FROM known
    ) LEFT JOIN known USING (category, availability_status) GROUP BY ALL"""

REVENUE_POTENTIAL_SQL = """
    SELECT row_number() OVER (ORDER BY full_thousands DESC, category)::INTEGER AS position, *
    FROM (
        SELECT category, coalesce(sum(price * stock), 0) / 1000 AS full_thousands,
               coalesce(sum(price * stock * (1 - discount_percentage / 100)), 0) / 1000
                   AS discounted_thousands
        FROM catalog_products GROUP BY category
    ) QUALIFY position <= 10"""

# No value lies strictly between an interpolated tercile boundary and the nearest value below it,
# so using that value as the boundary produces the same buckets.
PRICE_RATING_TERCILES_SQL = f"""
    WITH edges AS (
        SELECT measure, list(v ORDER BY v)[(count(*) - 1) // 3 + 1] AS first_edge,
               list(v ORDER BY v)[2 * (count(*) - 1) // 3 + 1] AS second_edge
        FROM {_MEASURES_SUBQUERY} WHERE v IS NOT NULL GROUP BY measure
    ), placed AS (
        SELECT product_id, measure,
               CASE WHEN v <= first_edge THEN 'Low' WHEN v <= second_edge THEN 'Medium'
                    WHEN v > second_edge THEN 'High' END AS tercile
        FROM {_MEASURES_SUBQUERY} JOIN edges USING (measure)
    ), products AS (
        SELECT product_id, max(tercile) FILTER (measure = 'price') AS price_tercile,
               max(tercile) FILTER (measure = 'rating') AS rating_tercile
        FROM placed GROUP BY product_id
    )
    SELECT price_tercile, rating_tercile, count(product_id) AS product_count
    FROM (
        SELECT *, unnest(['Low', 'Medium', 'High']) AS rating_tercile
        FROM (SELECT unnest(['Low', 'Medium', 'High']) AS price_tercile)
    ) LEFT JOIN products USING (price_tercile, rating_tercile) GROUP BY ALL"""

REVIEWS_WITH_PRODUCTS_SQL = f"""
    SELECT product_id, review_no, review_rating, comment_text, reviewer_name, reviewer_email,
           reviewed_at, is_negative, title, category, brand, price, listed_rating
    FROM {_REVIEWS_SUBQUERY}"""

MOST_REVIEWED_PRODUCTS_SQL = f"""
    SELECT ranked_by,
           row_number() OVER (
               PARTITION BY ranked_by
               ORDER BY CASE ranked_by WHEN 'reviews' THEN review_count ELSE rated_count END DESC,
                        product_id)::INTEGER AS position,
           * EXCLUDE (ranked_by)
    FROM (
        SELECT unnest(['reviews', 'ratings']) AS ranked_by, product_id, title,
               count(*) AS review_count, count(review_rating) AS rated_count,
               count(comment_text) AS comment_count,
               round_even(avg(review_rating) * 100, 0) / 100 AS avg_rating,
               round_even(stddev_samp(review_rating) * 100, 0) / 100 AS std_rating
        FROM {_REVIEWS_SUBQUERY} GROUP BY product_id, title
    ) QUALIFY position <= 10"""

SENTIMENT_BY_RATING_SQL = f"""
    SELECT review_rating AS rating, count(*) AS review_count,
           count(*) FILTER (is_negative) AS negative_count,
           count(*) FILTER (NOT is_negative) AS other_count
    FROM {_REVIEWS_SUBQUERY} GROUP BY review_rating"""

TOP_REVIEWERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, reviewer_name)::INTEGER AS position,
           reviewer_name, count(*) AS review_count,
           round_even(avg(review_rating) * 100, 0) / 100 AS avg_rating
    FROM {_REVIEWS_SUBQUERY} WHERE reviewer_name IS NOT NULL AND review_rating IS NOT NULL
    GROUP BY reviewer_name HAVING count(*) >= 3 QUALIFY position <= 10"""

BRAND_PERFORMANCE_SQL = f"""
    SELECT min_reviews,
           row_number() OVER (PARTITION BY min_reviews ORDER BY avg_rating DESC, brand)::INTEGER
               AS position,
           * EXCLUDE (min_reviews), (SELECT avg(review_rating) FROM {_REVIEWS_SUBQUERY}) AS overall_avg
    FROM (
        SELECT unnest([1, 5]) AS min_reviews, brand, count(review_rating) AS rated_count,
               round_even(avg(review_rating) * 100, 0) / 100 AS avg_rating,
               round_even(stddev_samp(review_rating) * 100, 0) / 100 AS std_rating,
               avg(price) AS avg_price
        FROM {_REVIEWS_SUBQUERY} WHERE brand IS NOT NULL GROUP BY brand
    ) WHERE rated_count >= min_reviews QUALIFY position <= 10"""

POLICY_IMPACT_SQL = f"""
    SELECT attribute, attribute_value, avg(review_rating) AS avg_rating,
           count(DISTINCT product_id) AS product_count
    FROM (
        SELECT *, unnest(['return_policy', 'warranty_information']) AS attribute,
               unnest([return_policy, warranty_information]) AS attribute_value
        FROM {_REVIEWS_SUBQUERY}
    ) WHERE attribute_value IS NOT NULL GROUP BY ALL"""

POLICY_WARRANTY_MATRIX_SQL = f"""
    WITH known AS (
        SELECT * FROM {_REVIEWS_SUBQUERY}
        WHERE return_policy IS NOT NULL AND warranty_information IS NOT NULL
    ), cells AS (
        SELECT return_policy, warranty_information, coalesce(avg(review_rating), 0) AS avg_rating
        FROM (
            SELECT DISTINCT return_policy,
                   unnest((SELECT list(DISTINCT warranty_information) FROM known))
                       AS warranty_information
            FROM known
        ) LEFT JOIN known USING (return_policy, warranty_information) GROUP BY ALL
    )
    SELECT *,
           dense_rank() OVER (ORDER BY round(warranty_mean, 12) DESC, warranty_information)::INTEGER
               AS warranty_position
    FROM (SELECT *, avg(avg_rating) OVER (PARTITION BY warranty_information) AS warranty_mean
          FROM cells)
    QUALIFY warranty_position <= 5"""

MONTHLY_REVIEWS_SQL = f"""
    SELECT date_trunc('month', reviewed_at AT TIME ZONE 'UTC')::DATE AS review_month,
           count(*) AS review_count, avg(review_rating) AS avg_rating
    FROM {_REVIEWS_SUBQUERY} WHERE reviewed_at IS NOT NULL GROUP BY 1"""

REVIEW_ACTIVITY_SQL = f"""
    WITH timed AS (
        SELECT isodow(moment)::INTEGER AS day_order, hour(moment)::INTEGER AS review_hour,
               dayname(moment) AS day_name, moment
        FROM (SELECT reviewed_at AT TIME ZONE 'UTC' AS moment FROM {_REVIEWS_SUBQUERY})
        WHERE moment IS NOT NULL
    )
    SELECT day_order, review_hour, day_name, count(moment) AS review_count
    FROM (
        SELECT DISTINCT day_order, day_name,
               unnest((SELECT list(DISTINCT review_hour) FROM timed)) AS review_hour
        FROM timed
    ) LEFT JOIN timed USING (day_order, day_name, review_hour) GROUP BY ALL"""

CUMULATIVE_REVIEWS_SQL = f"""
    SELECT product_id, review_no, reviewed_at,
           row_number() OVER (ORDER BY reviewed_at, product_id, review_no) AS cumulative_reviews
    FROM {_REVIEWS_SUBQUERY} WHERE reviewed_at IS NOT NULL"""

CATALOG_PROFILE_SQL = f"""
    SELECT table_name, column_name,
           CASE figures.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(figures.kind) END AS data_type,
           figures.total AS row_count, figures.total - figures.filled AS null_count
    FROM (
        SELECT 'products' AS table_name, * FROM (
            SELECT {{'kind': typeof(min(COLUMNS(*))), 'total': count(*),
                     'filled': count(COLUMNS(*))}}
            FROM ({FLAT_PRODUCTS_SQL})
        ) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'reviews', * FROM (
            SELECT {{'kind': typeof(min(COLUMNS(*))), 'total': count(*),
                     'filled': count(COLUMNS(*))}}
            FROM ({FLAT_REVIEWS_SQL})
        ) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    )"""

CATALOG_DESCRIBE_SQL = f"""
    SELECT measure, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
           min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
           quantile_cont(v, 0.75) AS q75, max(v) AS max_value
    FROM (
        SELECT measure, v FROM {_MEASURES_SUBQUERY}
        UNION ALL SELECT 'review_rating', review_rating FROM {_REVIEWS_SUBQUERY}
        UNION ALL SELECT 'review_rating', NULL
    ) GROUP BY measure"""

PRODUCT_CORRELATIONS_SQL = f"""
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.v + b.v) AS pair_count,
           CASE WHEN count(DISTINCT a.v) FILTER (b.v IS NOT NULL) > 1
                 AND count(DISTINCT b.v) FILTER (a.v IS NOT NULL) > 1
                THEN corr(a.v, b.v) END AS correlation
    FROM {_MEASURES_SUBQUERY} a JOIN {_MEASURES_SUBQUERY} b ON a.product_id IS NOT DISTINCT FROM b.product_id
    GROUP BY ALL"""

PRICE_RATING_TREND_SQL = """
    SELECT product_id, price, slope, intercept, intercept + slope * price AS fitted_rating
    FROM catalog_products LEFT JOIN (
        SELECT regr_slope(rating, price) AS slope, regr_intercept(rating, price) AS intercept
        FROM catalog_products WHERE rating IS NOT NULL HAVING count(DISTINCT price) > 1
    ) ON true"""

CATALOG_HISTOGRAMS_SQL = f"""
    WITH points AS (
        SELECT measure, v FROM {_MEASURES_SUBQUERY} WHERE measure IN ('price', 'discount_percentage')
        UNION ALL SELECT 'review_rating', review_rating FROM {_REVIEWS_SUBQUERY}
    ), ranges AS (
        SELECT measure, count(*) AS n,
               CASE measure WHEN 'price' THEN 30 WHEN 'review_rating' THEN 5 ELSE 20 END AS bins,
               min(v) - CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS low,
               max(v) + CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS high,
               (high - low) / bins AS width
        FROM points WHERE v IS NOT NULL GROUP BY measure
    ), edges AS (
        SELECT *, low + bin_no * width AS lower_edge,
               CASE WHEN bin_no = bins - 1 THEN high ELSE low + (bin_no + 1) * width END
                   AS upper_edge
        FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM ranges)
    )
    SELECT e.measure, bin_no, lower_edge, upper_edge, count(v) AS value_count,
           count(v) / (width * n) AS density
    FROM edges e LEFT JOIN points p
      ON e.measure = p.measure AND v >= lower_edge AND (v < upper_edge OR bin_no = bins - 1)
    GROUP BY e.measure, bin_no, lower_edge, upper_edge, width, n"""

CATEGORY_BOX_STATS_SQL = """
    WITH points AS (
        SELECT 'price' AS measure, category, price AS v FROM catalog_products
        UNION ALL
        SELECT 'discount_percentage', category, discount_percentage FROM catalog_products
        WHERE discount_percentage IS NOT NULL AND category IN (
            SELECT category FROM catalog_products GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 6)
    ), judged AS (
        SELECT *, v < q1 - 1.5 * (q3 - q1) - 1e-9 OR v > q3 + 1.5 * (q3 - q1) + 1e-9 AS outlier
        FROM points JOIN (
            SELECT measure, category, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                   quantile_cont(v, 0.75) AS q3
            FROM points GROUP BY ALL
        ) USING (measure, category)
    )
    SELECT measure, category, count(*) AS value_count, q1, median, q3,
           least(q1, min(v) FILTER (NOT outlier)) AS whisker_low,
           greatest(q3, max(v) FILTER (NOT outlier)) AS whisker_high,
           count(*) FILTER (outlier) AS outlier_count
    FROM judged GROUP BY measure, category, q1, median, q3"""

CATALOG_DENSITIES_SQL = f"""
    WITH points AS (
        SELECT 'review_rating' AS measure, '' AS category, review_rating::DOUBLE AS v
        FROM {_REVIEWS_SUBQUERY} WHERE review_rating IS NOT NULL
        UNION ALL
        SELECT 'price', category, price FROM catalog_products WHERE category IN (
            SELECT category FROM catalog_products GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8)
    ), curves AS (
        SELECT measure, category, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth,
               CASE measure WHEN 'price' THEN 100 ELSE 1000 END AS steps,
               CASE measure WHEN 'price' THEN 2 * bandwidth ELSE (max(v) - min(v)) / 2 END AS reach,
               min(v) - reach AS low, max(v) + reach AS high
        FROM points GROUP BY measure, category HAVING count(DISTINCT v) > 1
    ), grid AS (
        SELECT *, low + (high - low) * point_no / (steps - 1) AS x
        FROM (SELECT *, unnest(range(steps))::INTEGER AS point_no FROM curves)
    ), heights AS (
        SELECT measure, category, point_no, x, bandwidth,
               avg(exp(-pow((x - v) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS height
        FROM grid JOIN points USING (measure, category) GROUP BY ALL
    )
    SELECT * EXCLUDE (height), CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
    FROM heights"""
