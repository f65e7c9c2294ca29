-- Closed tickets of each roster account solved in the week, over its detail rows.
WITH bounds AS (
  SELECT CAST(date_trunc('week', DATE '2024-01-17') AS TIMESTAMP) AS s,
         CAST(date_trunc('week', DATE '2024-01-17') AS TIMESTAMP) + INTERVAL 4 DAY + INTERVAL 86399 SECOND AS e
),
addr AS (
  SELECT ue.user_id FROM user_emails ue JOIN users u ON u.user_id = ue.user_id
  WHERE ue.email IS NOT NULL AND lower(ue.email) IN (SELECT lower(email) FROM roster WHERE email IS NOT NULL)
),
act AS (
  SELECT a.user_id, t.created_at, t.solved_at, t.status, t.creator_id, b.s, b.e
  FROM tickets t JOIN addr a ON t.last_updater_id = a.user_id CROSS JOIN bounds b
  WHERE t.modified_at BETWEEN b.s AND b.e
)
SELECT user_id, count(*) FILTER (WHERE status = 6 AND solved_at BETWEEN s AND e) AS closed_count FROM act GROUP BY user_id
