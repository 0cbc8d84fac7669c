WITH cells AS (
    FROM (SELECT 'customer' AS record_source, customer_id, customer_name, email, join_date::VARCHAR AS join_date
          FROM customer_extracts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (customer_id, customer_name, email, join_date))
    UNION ALL
    FROM (SELECT 'productCatalog', product_id, product_name, category, (price + 0)::VARCHAR AS price
          FROM product_extracts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (product_id, product_name, category, price))
    UNION ALL
    FROM (SELECT 'salesOrder', order_id, customer_id, product_id, order_date::VARCHAR AS order_date,
                 quantity::VARCHAR AS quantity
          FROM order_extracts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (order_id, customer_id, product_id, order_date, quantity))
    UNION ALL
    FROM (SELECT 'returnsRefunds', return_id, order_id, product_id, customer_id, return_date::VARCHAR AS return_date,
                 (refund_amount + 0)::VARCHAR AS refund_amount, reason
          FROM return_extracts)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (return_id, order_id, product_id, customer_id, return_date, refund_amount, reason)
    )
)
SELECT record_source, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(DISTINCT cell) AS n_distinct, count(*) FILTER (trim(cell, ' ') = '') AS n_blank,
       count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS n_padded, max(n_alike) AS n_commonest
FROM (SELECT *, count(cell) OVER (PARTITION BY record_source, column_name, cell) AS n_alike FROM cells)
GROUP BY ALL
