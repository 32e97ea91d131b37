"""DuckDB SQL stating what the rental reports return, used as independent checks."""

REVENUE_BY_STORE_SQL = """
SELECT s.store_id, CAST(sum(p.amount) AS DECIMAL(18, 2)) AS revenue
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN store s ON s.store_id = i.store_id
GROUP BY s.store_id
"""

RENTALS_PER_MONTH_SQL = """
SELECT strftime(rental_date, '%Y-%m') AS month, count(*) AS rentals FROM rental GROUP BY 1
"""

RENTALS_PER_WEEKDAY_SQL = """
WITH days AS (
  SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                        (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) t(day_number, day_name)
), c AS (SELECT isodow(rental_date) AS d, count(*) AS n FROM rental GROUP BY 1)
SELECT day_number, day_name, coalesce(n, 0) AS rentals FROM days LEFT JOIN c ON c.d = day_number
"""

RENTALS_PER_HOUR_SQL = "SELECT hour(rental_date) AS hour, count(*) AS rentals FROM rental GROUP BY 1"

RENTALS_OVERLAPPING_PERIOD_SQL = """
SELECT rental_id, rental_date, return_date FROM rental
WHERE (return_date IS NULL OR return_date > rental_date)
  AND rental_date < TIMESTAMP '2025-06-08 00:00:00'
  AND (return_date IS NULL OR TIMESTAMP '2025-06-01 00:00:00' < return_date)
"""

UNIQUE_CUSTOMER_EMAILS_SQL = """
SELECT customer_id, email,
       customer_id = min(customer_id) OVER (PARTITION BY lower(email)) AS accepted
FROM rental_customer WHERE email IS NOT NULL
"""

INVALID_CUSTOMER_EMAILS_SQL = """
SELECT customer_id, email FROM rental_customer
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '\\S+@\\S+\\.\\S+')
"""

CUSTOMER_PREFERENCE_LOOKUP_SQL = """
SELECT customer_id,
       CASE WHEN regexp_matches(preferences, '"theme"\\s*=>\\s*"')
            THEN regexp_extract(preferences, '"theme"\\s*=>\\s*"([^"]*)"', 1) END AS value
FROM rental_customer
"""

RENTAL_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'rental' AS table_name, rental_id AS row_id, 'not_null:rental_date' AS rule FROM rental WHERE rental_date IS NULL
UNION ALL SELECT 'rental', rental_id, 'not_null:inventory_id' FROM rental WHERE inventory_id IS NULL
UNION ALL SELECT 'rental', rental_id, 'not_null:customer_id' FROM rental WHERE customer_id IS NULL
UNION ALL SELECT 'rental', rental_id, 'unique' FROM rental
  WHERE rental_id IN (SELECT rental_id FROM rental GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'rental', rental_id, 'fk:inventory_id' FROM rental
  WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory)
UNION ALL SELECT 'rental', rental_id, 'fk:customer_id' FROM rental
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM rental_customer)
UNION ALL SELECT 'payment', payment_id, 'not_null:customer_id' FROM payment WHERE customer_id IS NULL
UNION ALL SELECT 'payment', payment_id, 'not_null:amount' FROM payment WHERE amount IS NULL
UNION ALL SELECT 'payment', payment_id, 'not_null:payment_date' FROM payment WHERE payment_date IS NULL
UNION ALL SELECT 'payment', payment_id, 'unique' FROM payment
  WHERE payment_id IN (SELECT payment_id FROM payment GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'payment', payment_id, 'fk:rental_id' FROM payment
  WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL)
UNION ALL SELECT 'payment', payment_id, 'fk:customer_id' FROM payment
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM rental_customer)
"""

LOAD_RENTAL_TABLES_SQL = """
SELECT 'category' AS table_name, count(*) AS rows FROM category
UNION ALL SELECT 'film', count(*) FROM film
UNION ALL SELECT 'film_category', count(*) FROM film_category
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'payment', count(*) FROM payment
UNION ALL SELECT 'rental', count(*) FROM rental
UNION ALL SELECT 'rental_customer', count(*) FROM rental_customer
UNION ALL SELECT 'store', count(*) FROM store
"""

FILM_NOTE_UPDATE_SQL = """
SELECT film_id, rating, CASE WHEN rating = 'NC-17' THEN 'restricted' END AS note FROM film
"""

FILM_DESCRIPTION_WORD_COUNT_SQL = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(replace(description, '.', ''), ' ')) AS word
      FROM film WHERE description IS NOT NULL)
GROUP BY word
"""

PAYMENT_TOTAL_BY_STAFF_SQL = """
SELECT staff_id, CAST(sum(amount) AS DECIMAL(18, 2)) AS total_amount, count(*) AS payments
FROM payment GROUP BY staff_id
"""

TOP_FILMS_BY_RENTALS_SQL = """
SELECT f.film_id, f.title, count(*) AS rentals
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
GROUP BY f.film_id, f.title ORDER BY rentals DESC, f.film_id LIMIT 10
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT p.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(sum(p.amount) AS DECIMAL(18, 2)) AS total_spent
FROM payment p JOIN rental_customer c ON c.customer_id = p.customer_id
GROUP BY p.customer_id, c.first_name, c.last_name ORDER BY total_spent DESC, p.customer_id LIMIT 10
"""

TOP_CUSTOMERS_BY_RENTALS_SQL = """
SELECT r.customer_id, c.first_name, c.last_name, r.rentals
FROM (SELECT customer_id, count(*) AS rentals FROM rental GROUP BY 1
      ORDER BY rentals DESC, customer_id LIMIT 5) r
LEFT JOIN rental_customer c ON c.customer_id = r.customer_id
"""

RENTALS_MONTH_YEAR_PIVOT_SQL = """
WITH cells AS (
  SELECT year(rental_date) AS y, CAST(month(rental_date) AS INTEGER) AS month, count(*) AS n
  FROM rental GROUP BY 1, 2
)
SELECT month, max(CASE WHEN y = 2024 THEN n END) AS "2024",
       max(CASE WHEN y = 2025 THEN n END) AS "2025"
FROM cells GROUP BY month
"""

CUSTOMER_CONTACTS_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, email FROM rental_customer
"""
