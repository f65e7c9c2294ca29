-- The five counters per account and calendar month.
WITH t AS (
  SELECT t.*, date_trunc('month', t.modified_at) AS ps,
         CAST(last_day(t.modified_at) AS TIMESTAMP) + INTERVAL 86399 SECOND AS pe
  FROM tickets t JOIN users u ON u.user_id = t.last_updater_id
  WHERE t.modified_at IS NOT NULL
)
SELECT ps AS month_start, last_updater_id AS user_id,
  count(*) FILTER (WHERE created_at >= ps AND creator_id = last_updater_id) AS created_count,
  count(*) AS processed_count,
  count(*) FILTER (WHERE status = 4) AS waiting_count,
  count(*) FILTER (WHERE status = 5) AS solved_count,
  count(*) FILTER (WHERE status = 6 AND solved_at BETWEEN ps AND pe) AS closed_count
FROM t GROUP BY ps, last_updater_id
