WITH RECURSIVE sales AS (
  SELECT *, [email, customer_name] AS identity,
    lower(trim(customer_name, ' ')) AS name, lower(trim(email, ' ')) AS mailbox
  FROM valid_sales WHERE name <> '' AND mailbox <> ''
), marks AS (
  SELECT identity, [mailbox] AS mark FROM sales
  UNION SELECT identity, [name, delivery_address, city, state, zip_code]
  FROM sales WHERE delivery_address || city || state || zip_code IS NOT NULL
), links AS (
  SELECT DISTINCT a.identity, b.identity AS other FROM marks a JOIN marks b USING (mark)
), reached AS (
  SELECT * FROM links
  UNION SELECT reached.identity, links.other
  FROM reached JOIN links ON reached.other = links.identity
), spend AS (
  SELECT identity AS other, sum(coalesce(total_amount, 0)) AS spent FROM sales GROUP BY ALL
)
SELECT identity[2] AS customer_name, identity[1] AS email,
  min(other)[2] AS group_name, min(other)[1] AS group_email,
  count(*) AS group_size, sum(spent)::DOUBLE AS group_spent
FROM reached JOIN spend USING (other)
GROUP BY identity
