SELECT category, sum(quantity)::BIGINT AS items, sum(total_amount)::DOUBLE AS revenue,
  sum(discount)::DOUBLE AS discounts
FROM valid_sales GROUP BY ALL
