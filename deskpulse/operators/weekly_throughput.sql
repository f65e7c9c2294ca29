-- Tickets opened and solved per Monday-to-Sunday week.
WITH o AS (SELECT date_trunc('week', created_at) AS week_start, count(*) AS opened FROM tickets
           WHERE created_at IS NOT NULL GROUP BY 1),
     s AS (SELECT date_trunc('week', solved_at) AS week_start, count(*) AS solved FROM tickets
           WHERE solved_at IS NOT NULL GROUP BY 1)
SELECT coalesce(o.week_start, s.week_start) AS week_start, CAST(coalesce(opened, 0) AS BIGINT) AS opened,
       CAST(coalesce(solved, 0) AS BIGINT) AS solved, CAST(coalesce(opened, 0) - coalesce(solved, 0) AS BIGINT) AS net
FROM o FULL OUTER JOIN s ON o.week_start = s.week_start
