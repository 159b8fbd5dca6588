WITH cents AS (
  SELECT *, (coalesce(discount, 0)::DECIMAL(38, 2) * 1000)::HUGEINT AS taken,
    CASE WHEN price > 0 AND quantity > 0
      THEN (price::DECIMAL(38, 2) * 100)::HUGEINT * quantity END AS listed
  FROM valid_sales
)
SELECT category, (10 * ((taken - (taken % listed + listed) % listed) // listed))::BIGINT AS band,
  count(*) AS row_count, sum(coalesce(quantity, 0))::BIGINT AS items,
  sum(coalesce(total_amount, 0))::DOUBLE AS revenue,
  sum(coalesce(discount, 0))::DOUBLE AS discounts,
  sum(price)::DOUBLE / count(price) AS average_price
FROM cents GROUP BY ALL
