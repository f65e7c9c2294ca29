-- Counters summed over each account's week and the three calendar weeks before, by self-join.
WITH t AS (
  SELECT t.*, date_trunc('week', t.modified_at) AS ps,
         date_trunc('week', t.modified_at) + INTERVAL 4 DAY + INTERVAL 86399 SECOND AS pe
  FROM tickets t JOIN users u ON u.user_id = t.last_updater_id
  WHERE t.modified_at IS NOT NULL
),
w AS (
  SELECT ps AS week_start, last_updater_id AS user_id,
    count(*) FILTER (WHERE created_at >= ps AND creator_id = last_updater_id) AS c1,
    count(*) AS c2, count(*) FILTER (WHERE status = 4) AS c3, count(*) FILTER (WHERE status = 5) AS c4,
    count(*) FILTER (WHERE status = 6 AND solved_at BETWEEN ps AND pe) AS c5
  FROM t WHERE modified_at <= pe GROUP BY ps, last_updater_id
)
SELECT a.week_start, a.user_id,
  CAST(sum(b.c1) AS BIGINT) AS created_4w, CAST(sum(b.c2) AS BIGINT) AS processed_4w,
  CAST(sum(b.c3) AS BIGINT) AS waiting_4w, CAST(sum(b.c4) AS BIGINT) AS solved_4w,
  CAST(sum(b.c5) AS BIGINT) AS closed_4w
FROM w a JOIN w b ON a.user_id = b.user_id AND b.week_start BETWEEN a.week_start - INTERVAL 21 DAY AND a.week_start
GROUP BY a.week_start, a.user_id
