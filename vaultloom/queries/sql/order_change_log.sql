WITH cells AS (
    SELECT order_id, load_ts, unnest(['customer_id', 'product_id', 'order_date', 'quantity']) AS attribute_name,
           unnest([customer_id, product_id, order_date::VARCHAR, quantity::VARCHAR]) AS cell
    FROM counted_orders
)
SELECT n.order_id, n.load_ts, n.attribute_name, o.cell AS old_value, n.cell AS new_value,
       EXISTS (
           FROM cells e
           WHERE e.order_id = n.order_id AND e.attribute_name = n.attribute_name AND e.load_ts < n.load_ts
             AND e.cell IS NOT DISTINCT FROM n.cell
       ) AS is_reversal
FROM cells n ASOF JOIN cells o ON o.order_id = n.order_id AND o.attribute_name = n.attribute_name AND o.load_ts < n.load_ts
WHERE o.cell IS DISTINCT FROM n.cell
