-- Roster addresses with no ranked activity in the week of 2024-01-17.
WITH b AS (SELECT CAST(date_trunc('week', DATE '2024-01-17') AS TIMESTAMP) AS s),
acc AS (SELECT ue.user_id, lower(ue.email) AS k FROM user_emails ue JOIN users u ON u.user_id = ue.user_id
        WHERE ue.email IS NOT NULL),
active AS (
  SELECT DISTINCT acc.k FROM acc JOIN tickets t ON t.last_updater_id = acc.user_id, b
  WHERE t.modified_at BETWEEN b.s AND b.s + INTERVAL 4 DAY + INTERVAL 86399 SECOND
)
SELECT r.email, lower(r.email) IN (SELECT k FROM acc) AS reaches_account
FROM (SELECT DISTINCT email FROM roster WHERE email IS NOT NULL) r
WHERE lower(r.email) NOT IN (SELECT k FROM active)
