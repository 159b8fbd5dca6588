WITH offered AS (
  SELECT DISTINCT customer_key, location_key AS new_location_key, customer_name, email,
    delivery_address, city, state, zip_code, [delivery_address, city, state, zip_code] AS address
  FROM keyed_sales
), places AS (
  SELECT location_key, [delivery_address, city, state, zip_code] AS address FROM mart_location
), unseen AS (
  SELECT *, (SELECT min(location_key) FROM places
    WHERE places.address IS NOT DISTINCT FROM offered.address) AS stored_location_key
  FROM offered
  WHERE NOT EXISTS (
    SELECT 1 FROM mart_customer known JOIN places USING (location_key)
    WHERE known.customer_name IS NOT DISTINCT FROM offered.customer_name
      AND known.email IS NOT DISTINCT FROM offered.email
      AND places.address IS NOT DISTINCT FROM offered.address)
)
SELECT customer_key, coalesce(stored_location_key, new_location_key) AS location_key,
  stored_location_key, customer_name, email, delivery_address, city, state, zip_code
FROM unseen
