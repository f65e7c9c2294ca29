-- Accounts credited with tickets in the week of 2024-01-17 that no roster address reaches.
WITH b AS (SELECT CAST(date_trunc('week', DATE '2024-01-17') AS TIMESTAMP) AS s),
credited AS (
  SELECT t.last_updater_id AS user_id, count(*) AS tickets FROM tickets t, b
  WHERE t.modified_at BETWEEN b.s AND b.s + INTERVAL 4 DAY + INTERVAL 86399 SECOND GROUP BY 1
)
SELECT u.user_id, u.first_name, u.last_name, c.tickets
FROM credited c JOIN users u ON u.user_id = c.user_id
WHERE NOT EXISTS (
  SELECT 1 FROM user_emails ue WHERE ue.user_id = u.user_id AND ue.email IS NOT NULL
    AND lower(ue.email) IN (SELECT lower(email) FROM roster WHERE email IS NOT NULL)
)
