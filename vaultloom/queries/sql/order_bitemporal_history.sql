WITH arrivals AS (
    SELECT order_id, arrived_at AS known_at, row_number() OVER in_turn AS arrival_no, lead(arrived_at) OVER in_turn AS next_at
    FROM (SELECT DISTINCT order_id, arrived_at FROM order_extracts)
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY arrived_at)
),
counted AS (
    FROM arrivals JOIN order_extracts USING (order_id) WHERE arrived_at <= known_at
    QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id, known_at, load_ts)
),
versions AS (
    FROM counted
    QUALIFY (customer_id, product_id, order_date, quantity) IS DISTINCT FROM
        lag((customer_id, product_id, order_date, quantity)) OVER (PARTITION BY order_id, known_at ORDER BY load_ts)
),
believed AS (SELECT *, lead(load_ts) OVER (PARTITION BY order_id, known_at ORDER BY load_ts) AS valid_to FROM versions),
stretches AS (
    SELECT *, arrival_no - row_number() OVER (
               PARTITION BY order_id, load_ts, valid_to, customer_id, product_id, order_date, quantity ORDER BY known_at
           ) AS stretch
    FROM believed
)
SELECT order_id, load_ts AS valid_from, min(known_at) AS known_from, valid_to, last(next_at ORDER BY known_at) AS known_to,
       customer_id, product_id, order_date, quantity
FROM stretches GROUP BY order_id, load_ts, valid_to, customer_id, product_id, order_date, quantity, stretch
