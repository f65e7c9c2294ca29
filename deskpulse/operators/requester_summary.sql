-- Per filing account: tickets, open, solved, mean solve hours, latest filing.
SELECT t.creator_id, u.first_name, u.last_name, count(*) AS tickets,
  count(*) FILTER (WHERE t.status IN (1, 2, 3, 4)) AS open,
  count(*) FILTER (WHERE t.status IN (5, 6)) AS solved,
  avg(date_sub('second', t.created_at, t.solved_at) / 3600.0)
    FILTER (WHERE t.status IN (5, 6) AND t.created_at IS NOT NULL AND t.solved_at IS NOT NULL
            AND t.solved_at >= t.created_at) AS avg_solve_hours,
  max(t.created_at) AS last_created_at
FROM tickets t JOIN users u ON u.user_id = t.creator_id
GROUP BY t.creator_id, u.first_name, u.last_name
