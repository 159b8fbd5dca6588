WITH mailboxes AS (
  SELECT customer_name, lower(trim(email, ' ')) AS mailbox, sum(coalesce(total_amount, 0)) AS spent
  FROM valid_sales WHERE customer_name IS NOT NULL AND mailbox <> '' GROUP BY ALL
)
SELECT customer_name, count(*) AS mailbox_count, sum(spent)::DOUBLE AS total_spent,
  first(mailbox ORDER BY spent DESC, mailbox) AS main_mailbox, max(spent)::DOUBLE AS main_spent
FROM mailboxes GROUP BY customer_name HAVING count(*) > 1
