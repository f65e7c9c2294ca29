-- The ten accounts filing the most tickets per month, ties by smaller id.
WITH c AS (
  SELECT date_trunc('month', t.created_at) AS month_start, t.creator_id, u.first_name, u.last_name, count(*) AS tickets
  FROM tickets t JOIN users u ON u.user_id = t.creator_id
  WHERE t.created_at IS NOT NULL GROUP BY ALL
)
SELECT month_start, rank, creator_id, first_name, last_name, tickets FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY tickets DESC, creator_id) AS INTEGER) AS rank FROM c
) WHERE rank <= 10
