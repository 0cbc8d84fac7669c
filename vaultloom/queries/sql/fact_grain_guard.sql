SELECT if(record_source = 'salesOrder', 'fact_orders', 'fact_returns') AS fact_name, return_id, order_id, customer_id,
       product_id, load_ts, count(*) AS n_rows, count(DISTINCT clear_values) AS n_variants,
       count(DISTINCT clear_values) > 1 AS conflicting
FROM delivered
WHERE business_key IS NOT NULL AND record_source IN ('salesOrder', 'returnsRefunds')
GROUP BY ALL
HAVING count(*) > 1
