WITH loads AS (
    SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS load_before, lead(load_ts) OVER (ORDER BY load_ts) AS load_after
    FROM (SELECT DISTINCT load_ts FROM product_extracts)
), present AS (
    SELECT product_id, load_ts, load_after,
           lag(load_ts) OVER (PARTITION BY product_id ORDER BY load_ts) IS DISTINCT FROM load_before AS is_listed_anew
    FROM counted_products JOIN loads USING (load_ts)
)
SELECT product_id, min(load_ts) AS listed_from, max(load_ts) AS last_seen, count(*) AS n_loads,
       last(load_after ORDER BY load_ts) AS dropped_at
FROM (SELECT *, sum(is_listed_anew::INT) OVER (PARTITION BY product_id ORDER BY load_ts) AS listing FROM present)
GROUP BY product_id, listing
