-- Created and closed counts summed over the detail rows of the week of 2024-01-17.
WITH bounds AS (
  SELECT CAST(date_trunc('week', DATE '2024-01-17') AS TIMESTAMP) AS s,
         CAST(date_trunc('week', DATE '2024-01-17') AS TIMESTAMP) + INTERVAL 4 DAY + INTERVAL 86399 SECOND AS e
),
roster_keys AS (SELECT DISTINCT lower(email) AS k FROM roster WHERE email IS NOT NULL),
addr AS (
  SELECT ue.user_id, ue.email, u.first_name, u.last_name
  FROM user_emails ue JOIN users u ON u.user_id = ue.user_id
  WHERE ue.email IS NOT NULL AND lower(ue.email) IN (SELECT k FROM roster_keys)
),
act AS (
  SELECT a.user_id, a.email, a.first_name, a.last_name, t.ticket_id, t.title, t.created_at, t.modified_at,
         t.solved_at, t.status, t.creator_id, b.s, b.e
  FROM tickets t JOIN addr a ON t.last_updater_id = a.user_id CROSS JOIN bounds b
  WHERE t.modified_at BETWEEN b.s AND b.e
),
cnt AS (
  SELECT *,
    CAST(sum(CASE WHEN created_at >= s AND creator_id = user_id THEN 1 ELSE 0 END) OVER w AS BIGINT) AS created_count,
    CAST(count(*) OVER w AS BIGINT) AS processed_count,
    CAST(sum(CASE WHEN status = 4 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS waiting_count,
    CAST(sum(CASE WHEN status = 5 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS solved_count,
    CAST(sum(CASE WHEN status = 6 AND solved_at BETWEEN s AND e THEN 1 ELSE 0 END) OVER w AS BIGINT) AS closed_count
  FROM act WINDOW w AS (PARTITION BY user_id)
)
SELECT CAST(coalesce(sum(created_count), 0) AS BIGINT) AS created_total, CAST(coalesce(sum(closed_count), 0) AS BIGINT) AS closed_total
FROM cnt
