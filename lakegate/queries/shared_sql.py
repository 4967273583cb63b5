"""DuckDB SQL fragments shared by multiple queries."""

WIDE = "order_id, customer_id, product, unit_price, quantity, order_date, discount_code"

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"

VALID_TIME = """CASE WHEN order_date NOT LIKE '0000%' AND regexp_full_match(
        order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
    THEN try_cast(order_date AS TIMESTAMP) END"""

PARSED_TIME = f"""coalesce({VALID_TIME},
    CASE WHEN order_date NOT LIKE '%0000' AND regexp_full_match(order_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    THEN try_strptime(order_date, '%m/%d/%Y') END)"""

ORDERS_WITH_REJECTION_REASON = f"""(
SELECT *, {VALID_TIME} AS valid_time, {PARSED_TIME} AS order_time,
    CASE WHEN isfinite(unit_price * quantity) THEN unit_price * quantity END AS line_revenue,
    CASE WHEN quantity <= 0 THEN 'non_positive_quantity'
         WHEN unit_price <= 0 THEN 'non_positive_unit_price'
         WHEN valid_time IS NULL THEN 'invalid_order_date'
         WHEN customer_id IS NULL THEN 'missing_customer_id'
         WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'missing_order_id' END AS rejection_reason
FROM wide_orders)"""

STORED_SILVER = f"""(
SELECT * FROM {ORDERS_WITH_REJECTION_REASON} WHERE rejection_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file, row_seq) = 1)"""

LIVE_SILVER = """(
SELECT * FROM wide_orders
QUALIFY row_number() OVER (PARTITION BY order_id, order_date ORDER BY source_file, row_seq) = 1)"""

ORDER_TIMES = f"""(
SELECT order_id, max(order_time) AS order_time FROM {ORDERS_WITH_REJECTION_REASON} WHERE order_time IS NOT NULL GROUP BY order_id)"""

LIVE_GOLD = f"""(
SELECT order_time::DATE AS order_day, count(*) AS total_orders,
    strftime(max(order_time), '%Y-%m-%d %H:%M:%S') AS last_processed
FROM {ORDER_TIMES} GROUP BY 1)"""
