-- Each current fact with the text that its hash is taken of, where none of its values needs a spelling of its own.
WITH facts AS (
    SELECT 'fact_orders' AS fact_name, *, [order_id, customer_id, product_id] AS leading_values, price AS other_amount
    FROM order_facts
    UNION ALL BY NAME
    SELECT 'fact_returns' AS fact_name, *, refund_amount AS other_amount,
           [return_id, order_id, customer_id, product_id, return_date::VARCHAR, refund_amount::VARCHAR, reason]
               AS leading_values
    FROM return_facts
),
spelled AS (
    SELECT *, leading_values || [
               order_date::VARCHAR, quantity::VARCHAR, customer_name, email, category, price::VARCHAR,
               link_load_ts::VARCHAR
           ] AS texts
    FROM facts
)
SELECT fact_name, return_id, order_id, customer_id, product_id, link_load_ts,
       CASE WHEN list_bool_and([coalesce(NOT regexp_matches(t, '[\\|]'), false) FOR t IN texts])
                 AND price BETWEEN 0.01 AND 9999999 AND other_amount BETWEEN 0.01 AND 9999999
            THEN array_to_string(texts, '||') END AS plain_record
FROM spelled
