SELECT filesource, count(*) AS received,
  count(*) FILTER (is_valid) AS kept, count(*) FILTER (NOT is_valid) AS dropped,
  coalesce(sum(total_amount) FILTER (is_valid), 0)::DOUBLE AS kept_revenue,
  coalesce(sum(total_amount) FILTER (NOT is_valid), 0)::DOUBLE AS dropped_revenue
FROM (SELECT *, transaction_id || product_id IS NOT NULL AS is_valid FROM sales_raw)
GROUP BY ALL
