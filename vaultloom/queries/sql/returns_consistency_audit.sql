SELECT * FROM (
    SELECT return_id,
           unnest([
               if(o.order_id IS NULL, 'unknown_order', NULL),
               if(r.customer_id <> o.customer_id, 'other_customer', NULL),
               if(r.product_id <> o.product_id, 'other_product', NULL),
               if(return_date < order_date, 'before_order', NULL),
               if(refunds > quantity * top_price + 0.005, 'over_refunded', NULL)
           ]) AS problem,
           r.order_id
    FROM (SELECT *, sum(refund_amount) OVER (PARTITION BY order_id) AS refunds FROM shop_returns) r
    LEFT JOIN shop_orders o ON o.order_id = r.order_id
    LEFT JOIN (SELECT product_id, max(price) AS top_price FROM product_extracts GROUP BY ALL) p
        ON p.product_id = o.product_id
)
WHERE problem IS NOT NULL
