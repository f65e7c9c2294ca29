WITH ages AS (
  SELECT date_trunc('month', created_at)::TIMESTAMP AS month_start, true AS done,
         floor(epoch(solved_at - created_at) / 86400)::INT AS day
  FROM tickets WHERE status IN (5, 6) AND solved_at >= created_at
  UNION ALL
  SELECT date_trunc('month', created_at)::TIMESTAMP, false,
         floor(epoch((SELECT max(modified_at) FROM tickets) - created_at) / 86400)::INT
  FROM tickets WHERE status IN (1, 2, 3, 4) AND created_at <= (SELECT max(modified_at) FROM tickets)
),
days AS (
  SELECT s.month_start, s.day, s.solved, count(*) AS at_risk
  FROM (SELECT month_start, day, count(*) AS solved FROM ages WHERE done GROUP BY ALL) s
  JOIN ages a ON a.month_start = s.month_start AND a.day >= s.day
  GROUP BY ALL
)
SELECT month_start, day, at_risk, solved,
       product(1 - solved / at_risk) OVER (PARTITION BY month_start ORDER BY day) AS open_share
FROM days
