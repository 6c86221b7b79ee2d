"""DuckDB reference queries for the shop jobs, independent of the Spark implementation."""

# DuckDB divides decimals as doubles, so exact means are computed in integer cents.
DAILY_SALES_SUMMARY_SQL = """
    SELECT sales_date, total_orders, total_revenue,
           CAST(sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)) * 0.01
                AS DECIMAL(12, 2)) AS avg_order_value
    FROM (
        SELECT CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS sales_date,
               count(*) AS total_orders,
               CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_revenue,
               CAST(sum(total_amount) * 100 AS HUGEINT) AS cents,
               nullif(count(total_amount), 0) AS amounts
        FROM shop_orders WHERE order_status IN ('paid', 'shipped') GROUP BY 1
    )"""

USER_ORDER_SUMMARY_SQL = """
    SELECT user_id, count(*) AS total_orders,
           CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_spent,
           max(order_date) AS last_order_at, DATE '2025-01-01' AS snapshot_date
    FROM shop_orders WHERE order_status <> 'cancelled' GROUP BY user_id"""

PRODUCT_SALES_RANKING_SQL = """
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_sold,
           CAST(sum(quantity * CAST(unit_price AS DECIMAL(22, 2))) AS DECIMAL(22, 2))
               AS total_revenue,
           row_number() OVER (ORDER BY total_revenue DESC, product_id) AS rank_position,
           DATE '2025-01-01' AS snapshot_date
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE order_status IN ('paid', 'shipped') GROUP BY product_id"""

SHOP_LEADERS_SQL = f"""
    SELECT report, CAST(place AS INTEGER) AS position, subject, amount FROM (
        SELECT 'top_users' AS report, CAST(user_id AS VARCHAR) AS subject, total_spent AS amount,
               row_number() OVER (ORDER BY total_spent DESC NULLS LAST, user_id) AS place
        FROM ({USER_ORDER_SUMMARY_SQL})
        UNION ALL
        SELECT 'recent_days', CAST(sales_date AS VARCHAR), total_revenue,
               row_number() OVER (ORDER BY sales_date DESC NULLS LAST)
        FROM ({DAILY_SALES_SUMMARY_SQL})
        UNION ALL
        SELECT 'top_products', CAST(product_id AS VARCHAR), total_revenue, rank_position
        FROM ({PRODUCT_SALES_RANKING_SQL})
    ) WHERE place <= 10"""

HEADLINE_METRICS_SQL = """
    WITH quotients AS (
        SELECT 'customer_ltv_avg' AS query_name, 'average' AS result_key,
               CAST(sum(total_amount) * 10000 AS HUGEINT) AS above,
               count(DISTINCT user_id) FILTER (total_amount IS NOT NULL) AS below
        FROM shop_orders WHERE order_status <> 'cancelled'
        UNION ALL
        SELECT 'payment_success_rate', payment_status, count(*) * 1000000,
               (SELECT count(*) FROM shop_payments)
        FROM shop_payments GROUP BY payment_status
        UNION ALL
        SELECT 'avg_order_value', order_status, CAST(sum(total_amount) * 10000 AS HUGEINT),
               count(total_amount)
        FROM shop_orders GROUP BY order_status
    )
    SELECT query_name, result_key,
           CAST(sign(above) * ((2 * abs(above) + below) // nullif(2 * below, 0)) * 0.0001
                AS DECIMAL(18, 4)) AS metric_value
    FROM quotients"""

IMPORTED_PAYMENTS_SQL = """
    SELECT payment_id, order_id, nullif(payment_method, 'null') AS payment_method,
           nullif(payment_status, 'null') AS payment_status, paid_at
    FROM shop_payments"""

WAREHOUSE_AUDIT_SQL = """
    WITH records AS (
        SELECT 'shop_orders' AS table_name,
               [order_id::VARCHAR, user_id::VARCHAR, order_status, order_date::VARCHAR,
                total_amount::VARCHAR] AS fields
        FROM shop_orders
        UNION ALL
        SELECT 'shop_order_items',
               [order_item_id::VARCHAR, order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR,
                unit_price::VARCHAR]
        FROM shop_order_items
        UNION ALL
        SELECT 'shop_payments',
               [payment_id::VARCHAR, order_id::VARCHAR, payment_method, payment_status,
                paid_at::VARCHAR]
        FROM shop_payments
    ), layout AS (
        SELECT table_name, unnest(names) AS column_name,
               CAST(generate_subscripts(names, 1) AS INTEGER) AS position
        FROM (VALUES
            ('shop_orders', ['order_id', 'user_id', 'order_status', 'order_date', 'total_amount']),
            ('shop_order_items',
             ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price']),
            ('shop_payments',
             ['payment_id', 'order_id', 'payment_method', 'payment_status', 'paid_at'])
        ) AS listed(table_name, names)
    )
    SELECT table_name, column_name, position, true AS is_external, count(fields) AS row_count,
           count(fields) - count(nullif(fields[position], 'null')) AS null_count,
           count(DISTINCT nullif(fields[position], 'null')) AS distinct_count
    FROM layout LEFT JOIN records USING (table_name) GROUP BY ALL"""

CONSTRAINT_VIOLATIONS_SQL = """
    SELECT 'shop_orders' AS table_name, order_id AS row_id, 'order_status' AS column_name,
           'enum' AS rule
    FROM shop_orders WHERE order_status NOT IN ('pending', 'paid', 'shipped', 'cancelled')
    UNION ALL
    SELECT 'shop_payments', payment_id, 'payment_status', 'enum'
    FROM shop_payments WHERE payment_status NOT IN ('success', 'failed', 'pending')
    UNION ALL
    SELECT 'shop_payments', payment_id, 'payment_method', 'length'
    FROM shop_payments WHERE length(payment_method) > 50
    UNION ALL
    SELECT 'shop_payments', payment_id, 'order_id', 'foreign_key'
    FROM shop_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'shop_order_items', order_item_id, 'order_id', 'foreign_key'
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'game_listings', listing_id, 'app_id', 'not_null' FROM game_listings WHERE app_id IS NULL
    UNION ALL
    SELECT 'game_listings', listing_id, 'app_id', 'unique'
    FROM game_listings QUALIFY count(app_id) OVER (PARTITION BY app_id) > 1"""

REFRESHED_ORDERS_SQL = """
    SELECT order_id, user_id, order_status, order_date,
           CAST(coalesce(computed, o.total_amount) AS DECIMAL(22, 2)) AS total_amount,
           o.total_amount AS previous_total,
           coalesce(computed, o.total_amount) IS DISTINCT FROM o.total_amount AS changed
    FROM shop_orders o LEFT JOIN (
        SELECT order_id, sum(quantity * CAST(unit_price AS DECIMAL(22, 2))) AS computed
        FROM shop_order_items GROUP BY order_id
    ) USING (order_id)"""

BACKFILLED_PAYMENTS_SQL = """
    SELECT *, false AS is_new FROM shop_payments
    UNION ALL
    SELECT (SELECT coalesce(max(payment_id), 0) FROM shop_payments)
               + row_number() OVER (ORDER BY order_id),
           order_id, NULL, 'success', order_date, true
    FROM shop_orders ANTI JOIN shop_payments USING (order_id)
    WHERE order_status IN ('paid', 'shipped')"""
