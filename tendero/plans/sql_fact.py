"""Check SQL (DuckDB dialect) of the sales fact, used as a test oracle.

Each report's check SQL starts with ``SALES_FACT_CTE`` and selects from
``fact``. The tables are expected as views named after the raw tables.
"""

SALES_FACT_CTE = """
WITH lines AS (
    SELECT DISTINCT ON (order_item_id)
           order_item_id, order_id, product_id, quantity, unit_price, discount
    FROM order_lines
),
cur AS (
    SELECT order_id, customer_id, store_id, order_date, payment_method
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
          FROM order_headers)
    WHERE rn = 1
),
prod AS (
    SELECT product_id, min(product_name) AS product_name, min(category) AS category
    FROM products GROUP BY product_id
),
fact AS (
    SELECT l.order_item_id, l.order_id, l.product_id, o.customer_id, o.store_id, o.order_date,
           o.payment_method, p.product_name, p.category, l.quantity, l.unit_price, l.discount,
           CAST(l.quantity * l.unit_price AS DECIMAL(26,2)) AS importe_total
    FROM lines l JOIN cur o ON l.order_id = o.order_id JOIN prod p ON l.product_id = p.product_id
)
"""

SALES_FACT_SQL = SALES_FACT_CTE + "SELECT * FROM fact"

CURRENT_ORDERS_SQL = """
SELECT order_id, customer_id, store_id, order_date, payment_method, loaded_at, versions
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn,
             count(DISTINCT loaded_at) OVER (PARTITION BY order_id) AS versions
      FROM order_headers)
WHERE rn = 1
"""
