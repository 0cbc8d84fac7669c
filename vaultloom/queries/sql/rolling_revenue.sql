SELECT k.category, report_date, coalesce(sum(amount) FILTER (order_date = report_date), 0) AS revenue,
       coalesce(sum(amount) FILTER (order_date > report_date - 28), 0) AS revenue_28d,
       coalesce(sum(amount) FILTER (order_date >= DATE '2025-01-01'), 0) AS revenue_ytd
FROM (SELECT category, DATE '2025-01-01' + unnest(range(365))::INT AS report_date
      FROM (SELECT DISTINCT category FROM products)) k
LEFT JOIN (SELECT category, order_date, sum(amount) AS amount FROM sales GROUP BY ALL) s
    ON s.category IS NOT DISTINCT FROM k.category AND order_date <= report_date
GROUP BY ALL
