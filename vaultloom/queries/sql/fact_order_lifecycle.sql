WITH placed AS (
    SELECT order_id, min(load_ts) AS placed_at, count(*) - 1 AS n_amendments,
           nullif(max(load_ts), min(load_ts)) AS amended_at, min(load_ts) FILTER (quantity = 0) AS cancelled_at
    FROM order_versions GROUP BY order_id
),
returned AS (
    SELECT order_id, min(load_ts) AS returned_at,
           min(load_ts) FILTER (refund_amount > 0 AND NOT isnan(refund_amount)) AS refunded_at
    FROM counted_returns GROUP BY order_id
)
SELECT order_id, placed_at, n_amendments, amended_at, refunded_at, returned_at, cancelled_at,
       CASE WHEN order_id IN (SELECT order_id FROM shop_returns WHERE refund_amount > 0 AND NOT isnan(refund_amount))
                THEN 'refunded'
            WHEN order_id IN (SELECT order_id FROM shop_returns) THEN 'returned'
            WHEN order_id IN (SELECT order_id FROM shop_orders WHERE quantity = 0) THEN 'cancelled'
            ELSE 'placed' END AS stage
FROM placed LEFT JOIN returned USING (order_id)
