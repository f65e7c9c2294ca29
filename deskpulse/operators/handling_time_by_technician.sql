-- Handling hours per last updater and month of solving: count, mean, lower median, max.
WITH q AS (
  SELECT date_trunc('month', t.solved_at) AS month_start, t.last_updater_id AS user_id,
         date_sub('second', t.created_at, t.solved_at) / 3600.0 AS hours
  FROM tickets t JOIN users u ON u.user_id = t.last_updater_id
  WHERE t.status IN (5, 6) AND t.created_at IS NOT NULL AND t.solved_at IS NOT NULL AND t.solved_at >= t.created_at
),
r AS (SELECT *, row_number() OVER (PARTITION BY month_start, user_id ORDER BY hours) AS k,
             count(*) OVER (PARTITION BY month_start, user_id) AS n FROM q)
SELECT month_start, user_id, max(n) AS tickets, avg(hours) AS avg_hours,
       max(hours) FILTER (WHERE k = CAST(ceil(n / 2.0) AS BIGINT)) AS median_hours, max(hours) AS max_hours
FROM r GROUP BY month_start, user_id
