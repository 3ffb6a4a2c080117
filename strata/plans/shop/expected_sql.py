"""DuckDB SQL that computes the expected results of the shop queries."""

from __future__ import annotations

from strata.plans.expected_sql import percentage_sql, trim_sql, typed

# Table schemas as space-separated ``name[:type]`` entries; columns without a type are strings.
_COLUMNS = {
    "orders": "order_id customer_id order_status order_purchase_timestamp:timestamp order_approved_at:timestamp "
    "order_delivered_carrier_date:timestamp order_delivered_customer_date:timestamp "
    "order_estimated_delivery_date:timestamp",
    "order_items": "order_id order_item_id:int product_id seller_id shipping_limit_date:timestamp price:money "
    "freight_value:money",
    "payments": "order_id payment_sequential:int payment_type payment_installments:int payment_value:money",
    "reviews": "review_id order_id review_score:int review_comment_title review_comment_message "
    "review_creation_date:timestamp review_answer_timestamp:timestamp",
    "customers": "customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state",
    "sellers": "seller_id seller_zip_code_prefix seller_city seller_state",
    "products": "product_id product_category_name product_name_lenght:int product_description_lenght:int "
    "product_weight_g:int product_length_cm:int product_height_cm:int product_width_cm:int",
    "geolocation": "geolocation_zip_code_prefix geolocation_lat:double geolocation_lng:double geolocation_city "
    "geolocation_state",
    "category_names": "product_category_name product_category_name_english",
}


def _get_column_types(table: str) -> dict[str, str]:
    return dict(column.partition(":")[::2] for column in _COLUMNS[table].split())


def typed_columns(table: str) -> str:
    """Build the SELECT list that casts a table's raw columns to their declared types."""
    return ", ".join(
        f"{typed(name, dtype)} AS {name}" if dtype else name
        for name, dtype in _get_column_types(table).items()
    )


def _latest_raw_sql(table: str) -> str:
    return f"""(SELECT * EXCLUDE (dat_ref_carga) FROM shop_{table}
        WHERE dat_ref_carga = (SELECT max(dat_ref_carga) FROM shop_{table}))"""


def _typed_rows_sql(table: str) -> str:
    return f"(SELECT {typed_columns(table)} FROM {_latest_raw_sql(table)})"


def _deduplicated_rows_sql(table: str) -> str:
    return f"(SELECT {typed_columns(table)} FROM (SELECT DISTINCT * FROM {_latest_raw_sql(table)}))"


_PREVIOUS_ORDERS = "(SELECT * FROM shop_orders QUALIFY dense_rank() OVER (ORDER BY dat_ref_carga DESC) = 2)"
_LATEST_ORDERS = "(SELECT * FROM shop_orders QUALIFY dense_rank() OVER (ORDER BY dat_ref_carga DESC) = 1)"

DELAY = "(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER"

BAND = f"""
CASE WHEN {DELAY} < -12 THEN 'E | EXCELENTE'
     WHEN {DELAY} BETWEEN -12 AND -6 THEN 'O | OTIMO'
     WHEN {DELAY} BETWEEN -5 AND 0 THEN 'B | BOM'
     WHEN {DELAY} BETWEEN 1 AND 3 THEN 'T | TOLERAVEL'
     WHEN {DELAY} BETWEEN 4 AND 7 THEN 'R | RUIM'
     WHEN {DELAY} BETWEEN 8 AND 14 THEN 'G | GRAVE'
     WHEN {DELAY} BETWEEN 15 AND 28 THEN 'P | PESSIMO'
     WHEN {DELAY} > 28 THEN 'U | URGENTE' END"""

_DELIVERED = f"""(SELECT *, {DELAY} AS delay, {BAND} AS sigla FROM {_deduplicated_rows_sql("orders")}
    WHERE order_status = 'delivered' AND {DELAY} IS NOT NULL)"""
_SHIPMENTS = f"(SELECT DISTINCT order_id, seller_id FROM {_latest_raw_sql('order_items')} WHERE seller_id IS NOT NULL)"

BRONZE_COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT 'shop_{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count(nullif({name}, '')) AS null_count,
               coalesce(sum(length({name})), 0)::BIGINT AS characters,
               '2025-03-10' AS dat_ref_carga FROM {_latest_raw_sql(table)}"""
    for table in _COLUMNS
    for name in _get_column_types(table)
)

SILVER_TABLE_PROFILES = " UNION ALL ".join(
    f"""SELECT 'shop_{table}' AS table_name, max(dat_ref_carga) AS dat_ref_carga,
               count(DISTINCT dat_ref_carga) AS loads,
               count(*) AS bronze_rows, (SELECT count(*) FROM {_latest_raw_sql(table)}) AS silver_rows,
               {len(_get_column_types(table))} AS silver_columns,
               (SELECT {" + ".join(f"count(*) - count({name})" for name in _get_column_types(table))}
                FROM {_typed_rows_sql(table)}) AS null_cells
        FROM shop_{table}""" for table in _COLUMNS
)

TYPED_ORDERS = f"SELECT * FROM {_typed_rows_sql('orders')}"
TYPED_ITEMS = f"SELECT * FROM {_typed_rows_sql('order_items')}"
TYPED_PAYMENTS = f"SELECT * FROM {_typed_rows_sql('payments')}"
TYPED_REVIEWS = f"SELECT * FROM {_typed_rows_sql('reviews')}"
TYPED_CUSTOMERS = f"SELECT * FROM {_typed_rows_sql('customers')}"
TYPED_SELLERS = f"SELECT * FROM {_typed_rows_sql('sellers')}"
TYPED_PRODUCTS = f"SELECT * FROM {_typed_rows_sql('products')}"
TYPED_GEOLOCATION = f"SELECT * FROM {_typed_rows_sql('geolocation')}"

ORDER_DELAYS = f"""
SELECT order_id, customer_id, {DELAY} AS delivery_diff_promissed FROM {_typed_rows_sql("orders")} WHERE {DELAY} IS NOT NULL"""

BAND_SHARES = f"""
SELECT sigla, count(*) AS ordens, {percentage_sql("count(*)", "sum(count(*)) OVER ()")} AS porcentagem,
       DATE '2025-03-10' AS date_ref_carga
FROM (SELECT {BAND} AS sigla FROM {_typed_rows_sql("orders")} WHERE order_status = 'delivered')
WHERE sigla IS NOT NULL GROUP BY sigla"""


def _seller_performance_sql(orders: str, items: str, payments: str) -> str:
    return f"""
WITH takings AS (
    SELECT seller_id, sum(payment_value)::DECIMAL(20,4) AS total
    FROM {items} JOIN {payments} USING (order_id) GROUP BY seller_id
),
shares AS (
    SELECT seller_id, label, count(*) AS n,
           {percentage_sql("count(*)", "sum(count(*)) OVER (PARTITION BY seller_id)")} AS share
    FROM {items} JOIN (SELECT order_id, {BAND} AS label FROM {orders}) USING (order_id)
    WHERE label IS NOT NULL GROUP BY seller_id, label
),
summaries AS (
    SELECT seller_id, sum(n)::BIGINT AS pedidos,
           '[' || string_agg(label || '(' || share::DOUBLE || '%)', ', ' ORDER BY share DESC, label) || ']' AS summary
    FROM shares GROUP BY seller_id
)
SELECT seller_id AS id_vendedor, seller_city AS cidade, seller_state AS estado, total, pedidos,
       coalesce(summary, 'Nao localizado') AS resumo_entregas
FROM {_deduplicated_rows_sql("sellers")} JOIN takings USING (seller_id) LEFT JOIN summaries USING (seller_id) WHERE total IS NOT NULL"""


SELLER_PERFORMANCE = f"""
SELECT *, DATE '2025-03-10' AS date_ref_carga
FROM ({_seller_performance_sql(_typed_rows_sql("orders"), _typed_rows_sql("order_items"), _typed_rows_sql("payments"))})"""

SELLER_PERFORMANCE_BY_ORDER = _seller_performance_sql(
    _deduplicated_rows_sql("orders"), _SHIPMENTS, _deduplicated_rows_sql("payments")
)

SELLER_BAND_SHARES = f"""
SELECT seller_id, {BAND} AS sigla, count(*) AS item_count,
       {percentage_sql("count(*)", "sum(count(*)) OVER (PARTITION BY seller_id)")} AS share
FROM {_typed_rows_sql("order_items")} JOIN {_typed_rows_sql("orders")} USING (order_id)
WHERE seller_id IS NOT NULL AND {DELAY} IS NOT NULL GROUP BY 1, 2"""

_STORED_TABLES = [
    *(
        ("bronze", f"shop_{table}", _latest_raw_sql(table), "NULL")
        for table in _COLUMNS
    ),
    *(
        ("silver", f"shop_{table}", _latest_raw_sql(table), "NULL")
        for table in _COLUMNS
        if table != "payments"
    ),
    ("silver", "shop_payments", _typed_rows_sql("payments"), "sum(payment_value)"),
    ("gold", "delivery_time_table", f"({BAND_SHARES})", "sum(ordens)"),
    ("gold", "sellers_performance", f"({SELLER_PERFORMANCE})", "sum(total)"),
]

CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
               CAST({total_expr} AS DECIMAL(30,4)) AS check_total FROM {subquery}"""
    for layer, name, subquery, total_expr in _STORED_TABLES
)

SELLER_DELIVERY_DAYS = f"""
SELECT seller_id, avg(order_delivered_customer_date::DATE - order_purchase_timestamp::DATE) AS avg_delivery_days,
       count(*) AS total_orders
FROM {_SHIPMENTS} JOIN {_deduplicated_rows_sql("orders")} USING (order_id) GROUP BY seller_id"""

TOP_SELLERS = f"""
SELECT seller_state,
       (row_number() OVER (PARTITION BY seller_state ORDER BY sum(price) DESC, seller_id))::INTEGER AS place,
       seller_id, sum(price)::DECIMAL(20,4) AS revenue,
       {percentage_sql("sum(price)", "sum(sum(price)) OVER (PARTITION BY seller_state)", 20)} AS state_share
FROM {_deduplicated_rows_sql("order_items")} JOIN {_deduplicated_rows_sql("orders")} USING (order_id) JOIN {_deduplicated_rows_sql("sellers")} USING (seller_id)
WHERE order_status = 'delivered' AND price IS NOT NULL GROUP BY seller_state, seller_id QUALIFY place <= 3"""

SELLER_PROFILES = f"""
SELECT seller_id, count(*) AS order_count, avg(delay) AS mean_delay_days, avg((delay > 0)::INTEGER) AS late_share
FROM {_SHIPMENTS} JOIN {_DELIVERED} USING (order_id) GROUP BY seller_id"""

ORDERS_WITH_PAYMENTS = f"SELECT * FROM {_typed_rows_sql('orders')} JOIN {_typed_rows_sql('payments')} USING (order_id)"

ORDER_FACTS = f"""
WITH items AS (
    SELECT order_id, count(*) AS n, count(DISTINCT seller_id) AS sellers, sum(price) AS price,
           sum(freight_value) AS freight
    FROM {_deduplicated_rows_sql("order_items")} GROUP BY order_id
),
paid AS (SELECT order_id, sum(payment_value) AS amount FROM {_deduplicated_rows_sql("payments")} GROUP BY order_id),
latest AS (
    SELECT order_id, review_score FROM {_deduplicated_rows_sql("reviews")} WHERE review_score BETWEEN 1 AND 5
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_score DESC)
)
SELECT order_id, order_status, order_purchase_timestamp::DATE AS order_date, customer_unique_id, customer_state,
       coalesce(n, 0) AS item_count, coalesce(sellers, 0) AS seller_count,
       coalesce(price, 0)::DECIMAL(20,4) AS items_value,
       coalesce(freight, 0)::DECIMAL(20,4) AS freight_value, coalesce(amount, 0)::DECIMAL(20,4) AS paid_value,
       review_score, {DELAY} AS delay_days
FROM {_deduplicated_rows_sql("orders")} LEFT JOIN {_deduplicated_rows_sql("customers")} USING (customer_id)
LEFT JOIN items USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN latest USING (order_id)"""

PAYMENT_MISMATCHES = f"""
WITH charged AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS amount
    FROM {_deduplicated_rows_sql("order_items")} GROUP BY order_id
),
received AS (SELECT order_id, sum(payment_value) AS amount FROM {_deduplicated_rows_sql("payments")} GROUP BY order_id)
SELECT order_id, coalesce(c.amount, 0)::DECIMAL(20,4) AS due, coalesce(r.amount, 0)::DECIMAL(20,4) AS paid,
       (paid - due)::DECIMAL(20,4) AS difference,
       CASE WHEN c.order_id IS NULL THEN 'no_items' WHEN r.order_id IS NULL THEN 'no_payment'
            WHEN difference > 0.01 THEN 'overpaid' WHEN difference < -0.01 THEN 'underpaid' END AS finding
FROM charged c FULL JOIN received r USING (order_id) WHERE order_id IS NOT NULL AND finding IS NOT NULL"""

MONTHLY_REVENUE = f"""
WITH months AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month, count(DISTINCT order_id) AS order_count,
           coalesce(sum(payment_value), 0)::DECIMAL(24,4) AS revenue
    FROM {_deduplicated_rows_sql("orders")} LEFT JOIN {_deduplicated_rows_sql("payments")} USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
      AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable') GROUP BY 1
)
SELECT m.*, (sum(m.revenue) OVER (ORDER BY m.order_month))::DECIMAL(24,4) AS running_revenue,
       m.revenue::DOUBLE / nullif(p.revenue, 0)::DOUBLE - 1 AS growth
FROM months m LEFT JOIN months p ON p.order_month + INTERVAL 1 MONTH = m.order_month"""

CATEGORY_REVENUE = f"""
SELECT coalesce(product_category_name_english, product_category_name, 'unknown') AS category, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0)::DECIMAL(24,4) AS revenue,
       {percentage_sql("coalesce(sum(price), 0)", "sum(sum(price)) OVER ()", 20)} AS revenue_share
FROM {_deduplicated_rows_sql("order_items")} LEFT JOIN {_deduplicated_rows_sql("products")} USING (product_id)
LEFT JOIN {_deduplicated_rows_sql("category_names")} USING (product_category_name) GROUP BY 1"""

CUSTOMER_COHORTS = f"""
WITH purchases AS (
    SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS bought
    FROM {_deduplicated_rows_sql("orders")} JOIN {_deduplicated_rows_sql("customers")} USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
),
people AS (
    SELECT person, min(bought) AS cohort_month, count(*) OVER (PARTITION BY min(bought)) AS size
    FROM purchases GROUP BY person
)
SELECT cohort_month, date_diff('month', cohort_month, bought)::INTEGER AS months_since,
       count(DISTINCT person) AS customers,
       {percentage_sql("count(DISTINCT person)", "max(size)")} AS retained_share
FROM purchases JOIN people USING (person) GROUP BY 1, 2"""

SCORES_BY_BAND = f"""
SELECT sigla, count(*) AS reviews,
       {", ".join(f"count(*) FILTER (review_score = {n}) AS score_{n}" for n in range(1, 6))},
       avg(review_score) AS mean_score
FROM {_deduplicated_rows_sql("reviews")} JOIN {_DELIVERED} USING (order_id) WHERE review_score BETWEEN 1 AND 5 GROUP BY sigla"""

STAGE_DURATIONS = f"""
WITH stages AS (
    SELECT customer_state, unnest(['approval', 'handover', 'transit']) AS stage,
           unnest([epoch(order_approved_at) - epoch(order_purchase_timestamp),
                   epoch(order_delivered_carrier_date) - epoch(order_approved_at),
                   epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date)]) / 3600 AS length
    FROM {_deduplicated_rows_sql("orders")} LEFT JOIN {_deduplicated_rows_sql("customers")} USING (customer_id)
)
SELECT customer_state, stage, count(*) FILTER (length >= 0) AS measured, count(*) FILTER (length < 0) AS out_of_order,
       avg(length) FILTER (length >= 0) AS mean_hours, median(length) FILTER (length >= 0) AS median_hours
FROM stages WHERE length IS NOT NULL GROUP BY ALL"""

SORTED_DELIVERY_SECONDS = f"""
SELECT customer_state,
       list_sort(list(date_diff('second', order_purchase_timestamp, order_delivered_customer_date))) AS times
FROM {_deduplicated_rows_sql("orders")} LEFT JOIN {_deduplicated_rows_sql("customers")} USING (customer_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date >= order_purchase_timestamp GROUP BY ALL"""

DELAYS_BY_DISTANCE = f"""
WITH centres AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(median(geolocation_lat)) AS lat,
           radians(median(geolocation_lng)) AS lon
    FROM {_deduplicated_rows_sql("geolocation")} WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 GROUP BY 1
),
trips AS (
    SELECT delay, 2 * 6371 * asin(sqrt(
               pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS km
    FROM {_SHIPMENTS} JOIN {_DELIVERED} USING (order_id)
    LEFT JOIN {_deduplicated_rows_sql("sellers")} USING (seller_id) LEFT JOIN {_deduplicated_rows_sql("customers")} USING (customer_id)
    LEFT JOIN centres a ON a.zip = seller_zip_code_prefix LEFT JOIN centres b ON b.zip = customer_zip_code_prefix
)
SELECT (floor(km / 500) * 500)::INTEGER AS from_km, count(*) AS shipments,
       count(*) FILTER (delay > 0) AS late_shipments,
       avg(delay) AS mean_delay_days
FROM trips GROUP BY 1"""

LATE_DELIVERY_OUTCOMES = f"""
SELECT order_id, delay > 0 AS is_late FROM {_DELIVERED} WHERE order_purchase_timestamp >= TIMESTAMP '2024-11-01'"""

LOW_REVIEW_OUTCOMES = f"""
SELECT review_id, order_id, review_score <= 2 AS is_low FROM {_deduplicated_rows_sql("reviews")}
WHERE review_score BETWEEN 1 AND 5 AND review_creation_date >= TIMESTAMP '2024-11-01'
  AND {trim_sql("review_comment_message")} != ''"""

KEY_QUALITY = " UNION ALL ".join(
    f"""SELECT 'shop_{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               count({name}) - count(DISTINCT {name}) AS surplus_count, null_count = 0 AND surplus_count = 0 AS is_key
        FROM {_latest_raw_sql(table)}"""
    for table in _COLUMNS
    for name in _get_column_types(table)
    if name.endswith("_id")
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT 'shop_{child}' AS table_name, '{key}' AS column_name, {key} AS missing_value, count(*) AS row_count
        FROM {_latest_raw_sql(child)} ANTI JOIN {_latest_raw_sql(parent)} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for child, key, parent in [
        ("order_items", "order_id", "orders"),
        ("payments", "order_id", "orders"),
        ("reviews", "order_id", "orders"),
        ("order_items", "seller_id", "sellers"),
        ("order_items", "product_id", "products"),
        ("orders", "customer_id", "customers"),
        ("products", "product_category_name", "category_names"),
    ]
)

UNPARSEABLE_VALUES = " UNION ALL ".join(
    f"""SELECT 'shop_{table}' AS table_name, '{name}' AS column_name, {name} AS raw_value, count(*) AS occurrences
        FROM {_latest_raw_sql(table)} WHERE {trim_sql(name)} != '' AND {typed(name, dtype)} IS NULL GROUP BY {name}"""
    for table in _COLUMNS
    for name, dtype in _get_column_types(table).items()
    if dtype
)

EXACT_KEY_CARDINALITY = " UNION ALL ".join(
    f"""SELECT dat_ref_carga, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(DISTINCT {name}) AS distinct_count FROM shop_order_items GROUP BY dat_ref_carga"""
    for name in ("order_id", "product_id", "seller_id")
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
    for name in sorted(_get_column_types("orders"))
)

ORDER_CHANGES = f"""
WITH compared AS (
    SELECT DISTINCT order_id, old.order_id IS NULL AS is_new, new.order_id IS NULL AS is_gone,
           list_filter([{_CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL) AS differing
    FROM {_PREVIOUS_ORDERS} old FULL JOIN {_LATEST_ORDERS} new USING (order_id)
)
SELECT order_id,
       CASE WHEN is_new THEN 'inserted' WHEN is_gone THEN 'absent' WHEN len(differing) > 0 THEN 'updated'
            ELSE 'unchanged' END AS change,
       CASE WHEN is_new OR is_gone THEN [] ELSE differing END AS changed_columns
FROM compared"""

ORDERS_WITH_MERGED_PROGRESS = f"""
SELECT DISTINCT order_id, coalesce(old.customer_id, new.customer_id) AS customer_id,
       if(new.order_id IS NULL, old.order_status, new.order_status) AS order_status, old.order_approved_at,
       if(new.order_id IS NULL, old.order_delivered_customer_date, new.order_delivered_customer_date)
           AS order_delivered_customer_date,
       old.order_estimated_delivery_date
FROM {_PREVIOUS_ORDERS} old FULL JOIN {_LATEST_ORDERS} new USING (order_id)"""

CURRENT_PAYMENTS = f"""
SELECT * FROM (SELECT DISTINCT {typed_columns("payments")}, dat_ref_carga FROM shop_payments)
QUALIFY order_id IS NULL OR payment_sequential IS NULL OR 1 = row_number() OVER (
    PARTITION BY order_id, payment_sequential
    ORDER BY dat_ref_carga DESC, payment_value DESC NULLS LAST, payment_type DESC NULLS LAST,
             payment_installments DESC NULLS LAST)"""

_ORDER_MONTH = (
    f"date_trunc('month', {typed('order_purchase_timestamp', 'timestamp')})::DATE"
)

MONTHS_AFTER_RELOAD = f"""
WITH reloaded AS (SELECT *, {_ORDER_MONTH} AS order_month FROM {_LATEST_ORDERS} WHERE order_month >= DATE '2024-01-01'),
kept AS (FROM (SELECT *, {_ORDER_MONTH} AS order_month FROM {_PREVIOUS_ORDERS}) ANTI JOIN reloaded USING (order_month))
SELECT order_month, dat_ref_carga, count(*) AS row_count, count(*) FILTER (order_status = 'delivered') AS delivered_rows
FROM (FROM reloaded UNION ALL FROM kept) GROUP BY ALL"""

DAILY_BACKLOG = f"""
WITH counted AS (
    SELECT order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS arrived,
           order_estimated_delivery_date::DATE AS promised, coalesce(order_status, '') AS status
    FROM {_deduplicated_rows_sql("orders")}
    WHERE bought IS NOT NULL AND (arrived IS NULL OR bought <= arrived) AND status NOT IN ('canceled', 'unavailable')
      AND NOT (status = 'delivered' AND arrived IS NULL)
),
days AS (SELECT unnest(generate_series(min(bought), DATE '2025-03-10', INTERVAL 1 DAY))::DATE AS day FROM counted)
SELECT day AS backlog_date, count(*) FILTER (bought = day) AS purchased, count(*) FILTER (arrived = day) AS delivered,
       count(*) FILTER (arrived IS NULL OR arrived > day) AS open_orders,
       count(*) FILTER ((arrived IS NULL OR arrived > day) AND promised < day) AS overdue_orders
FROM days JOIN counted ON bought <= day GROUP BY day"""

ROW_OUTCOMES = f"""
WITH fated AS (
    SELECT 'shop_orders' AS table_name, NULL AS paid,
           CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                WHEN coalesce(order_delivered_customer_date, '') = '' THEN 'missing'
                WHEN coalesce(order_estimated_delivery_date, '') = '' THEN 'missing'
                WHEN {typed("order_delivered_customer_date", "timestamp")} IS NULL THEN 'unreadable'
                WHEN {typed("order_estimated_delivery_date", "timestamp")} IS NULL THEN 'unreadable'
                ELSE 'counted' END AS fate
    FROM {_latest_raw_sql("orders")}
    UNION ALL
    SELECT 'shop_payments', {typed("payment_value", "money")} AS paid,
           CASE WHEN coalesce(payment_value, '') = '' THEN 'missing'
                WHEN paid IS NULL THEN 'unreadable'
                WHEN nullif(order_id, '') IN (
                    SELECT order_id FROM {_SHIPMENTS} JOIN {_latest_raw_sql("sellers")} USING (seller_id) WHERE seller_id != '')
                    THEN 'counted'
                WHEN nullif(order_id, '') IN (SELECT order_id FROM {_latest_raw_sql("order_items")}) THEN 'no_seller'
                ELSE 'no_items' END
    FROM {_latest_raw_sql("payments")}
),
fates AS (
    SELECT 'shop_orders' AS table_name, unnest(['not_delivered', 'missing', 'unreadable', 'counted']) AS fate,
           (SELECT sum(ordens) FROM ({BAND_SHARES}))::DECIMAL(30,4) AS in_gold
    UNION ALL
    SELECT 'shop_payments', unnest(['missing', 'unreadable', 'no_items', 'no_seller', 'counted']),
           (SELECT sum(total) FROM ({SELLER_PERFORMANCE}))::DECIMAL(30,4)
)
SELECT table_name, fate, count(fated.fate) AS row_count,
       IF(table_name = 'shop_payments', coalesce(sum(paid), 0), NULL)::DECIMAL(30,4) AS amount,
       IF(fate = 'counted', coalesce(in_gold, 0), NULL)::DECIMAL(30,4) AS gold_value
FROM fates LEFT JOIN fated USING (table_name, fate) GROUP BY table_name, fate, in_gold"""
