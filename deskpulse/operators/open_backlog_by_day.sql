-- Open tickets at the end of every day, counted directly per day.
WITH t AS (SELECT * FROM tickets WHERE created_at IS NOT NULL),
bounds AS (SELECT min(CAST(created_at AS DATE)) AS lo,
                  greatest(max(CAST(created_at AS DATE)), max(CAST(modified_at AS DATE)), max(CAST(solved_at AS DATE))) AS hi FROM t),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
opened AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM t GROUP BY 1),
solved AS (SELECT CAST(solved_at AS DATE) AS day, count(*) AS n FROM t WHERE solved_at IS NOT NULL GROUP BY 1),
open_count AS (
  SELECT d.day, count(t.ticket_id) AS n
  FROM days d LEFT JOIN t ON CAST(t.created_at AS DATE) <= d.day
                         AND (t.solved_at IS NULL OR CAST(t.solved_at AS DATE) > d.day)
  GROUP BY d.day
)
SELECT d.day, CAST(coalesce(oc.n, 0) AS BIGINT) AS open, CAST(coalesce(o.n, 0) AS BIGINT) AS opened,
       CAST(coalesce(s.n, 0) AS BIGINT) AS solved
FROM days d LEFT JOIN open_count oc ON oc.day = d.day LEFT JOIN opened o ON o.day = d.day
LEFT JOIN solved s ON s.day = d.day
