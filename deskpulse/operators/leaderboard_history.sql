-- Every week, month and year ranking of the history, row by row.
WITH roster_keys AS (SELECT DISTINCT lower(email) AS k FROM roster WHERE email IS NOT NULL),
addr AS (
  SELECT ue.user_id, ue.email, u.first_name, u.last_name
  FROM user_emails ue JOIN users u ON u.user_id = ue.user_id
  WHERE ue.email IS NOT NULL AND lower(ue.email) IN (SELECT k FROM roster_keys)
),
assigned AS (
  SELECT *, 'week' AS period, date_trunc('week', modified_at) AS s,
         date_trunc('week', modified_at) + INTERVAL 4 DAY + INTERVAL 86399 SECOND AS e
  FROM tickets WHERE modified_at IS NOT NULL
    AND modified_at <= date_trunc('week', modified_at) + INTERVAL 4 DAY + INTERVAL 86399 SECOND
  UNION ALL
  SELECT *, 'month', date_trunc('month', modified_at), CAST(last_day(modified_at) AS TIMESTAMP) + INTERVAL 86399 SECOND
  FROM tickets WHERE modified_at IS NOT NULL
  UNION ALL
  SELECT *, 'year', date_trunc('year', modified_at), date_trunc('year', modified_at) + INTERVAL 1 YEAR - INTERVAL 1 SECOND
  FROM tickets WHERE modified_at IS NOT NULL
),
act AS (
  SELECT a.user_id, a.email, a.first_name, a.last_name, t.ticket_id, t.created_at, t.solved_at, t.status,
         t.creator_id, t.period, t.s, t.e
  FROM assigned t JOIN addr a ON t.last_updater_id = a.user_id
),
cnt AS (
  SELECT *,
    CAST(sum(CASE WHEN created_at >= s AND creator_id = user_id THEN 1 ELSE 0 END) OVER w AS BIGINT) AS created_count,
    CAST(count(*) OVER w AS BIGINT) AS processed_count,
    CAST(sum(CASE WHEN status = 4 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS waiting_count,
    CAST(sum(CASE WHEN status = 5 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS solved_count,
    CAST(sum(CASE WHEN status = 6 AND solved_at BETWEEN s AND e THEN 1 ELSE 0 END) OVER w AS BIGINT) AS closed_count
  FROM act WINDOW w AS (PARTITION BY period, s, user_id)
),
ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY period, s, email ORDER BY closed_count DESC, created_at ASC NULLS FIRST, ticket_id ASC) AS rn_first,
    row_number() OVER (PARTITION BY period, s, email ORDER BY closed_count ASC, created_at DESC NULLS LAST, ticket_id DESC) AS rn_last
  FROM cnt
),
slot AS (
  SELECT period, s, email, closed_count AS slot_closed, created_at AS slot_created, ticket_id AS slot_ticket
  FROM ordered WHERE rn_first = 1
),
val AS (
  SELECT period, s, e, email, first_name, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
         created_count, processed_count, waiting_count, solved_count, closed_count
  FROM ordered WHERE rn_last = 1
),
scored AS (
  SELECT v.*, sl.slot_closed, sl.slot_created, sl.slot_ticket,
         CAST(created_count * 1.5 + processed_count * 2.5 + waiting_count * 1.0 + solved_count * 3.0
              + closed_count * 1.5 AS DOUBLE) AS score
  FROM val v JOIN slot sl ON sl.email = v.email AND sl.period = v.period AND sl.s = v.s
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY period, s ORDER BY score DESC, slot_closed DESC,
                 slot_created ASC NULLS FIRST, slot_ticket ASC, email ASC) AS INTEGER) AS position
  FROM scored
)
SELECT period, s AS period_start, e AS period_end, position, email, first_name, full_name, created_count,
       processed_count, waiting_count, solved_count, closed_count, score,
       CASE position WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' ELSE 'none' END AS tier,
       CASE position WHEN 1 THEN '🥇' WHEN 2 THEN '🥈' WHEN 3 THEN '🥉' ELSE '' END AS badge
FROM ranked
