SELECT CASE record_source WHEN 'customer' THEN 'hub_customer' WHEN 'productCatalog' THEN 'hub_product'
            ELSE 'hub_order' END AS hub_name,
       business_key, sha256(business_key) AS hash_key, min(load_ts) AS load_ts
FROM delivered
WHERE business_key IS NOT NULL AND record_source <> 'returnsRefunds'
GROUP BY ALL
