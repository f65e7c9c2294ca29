-- Weekly ranking with weights 0, 1, 0, 0, 10.
WITH bounds AS (
  SELECT CAST(date_trunc('week', DATE '2024-01-17') AS TIMESTAMP) AS s,
         CAST(date_trunc('week', DATE '2024-01-17') AS TIMESTAMP) + INTERVAL 4 DAY + INTERVAL 86399 SECOND AS e
),
roster_keys AS (SELECT DISTINCT lower(email) AS k FROM roster WHERE email IS NOT NULL),
addr AS (
  SELECT ue.user_id, ue.email, u.first_name, u.last_name
  FROM user_emails ue JOIN users u ON u.user_id = ue.user_id
  WHERE ue.email IS NOT NULL AND lower(ue.email) IN (SELECT k FROM roster_keys)
),
act AS (
  SELECT a.user_id, a.email, a.first_name, a.last_name, t.ticket_id, t.title, t.created_at, t.modified_at,
         t.solved_at, t.status, t.creator_id, b.s, b.e
  FROM tickets t JOIN addr a ON t.last_updater_id = a.user_id CROSS JOIN bounds b
  WHERE t.modified_at BETWEEN b.s AND b.e
),
cnt AS (
  SELECT *,
    CAST(sum(CASE WHEN created_at >= s AND creator_id = user_id THEN 1 ELSE 0 END) OVER w AS BIGINT) AS created_count,
    CAST(count(*) OVER w AS BIGINT) AS processed_count,
    CAST(sum(CASE WHEN status = 4 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS waiting_count,
    CAST(sum(CASE WHEN status = 5 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS solved_count,
    CAST(sum(CASE WHEN status = 6 AND solved_at BETWEEN s AND e THEN 1 ELSE 0 END) OVER w AS BIGINT) AS closed_count
  FROM act WINDOW w AS (PARTITION BY user_id)
),
ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY email ORDER BY closed_count DESC, created_at ASC NULLS FIRST, ticket_id ASC) AS rn_first,
    row_number() OVER (PARTITION BY email ORDER BY closed_count ASC, created_at DESC NULLS LAST, ticket_id DESC) AS rn_last
  FROM cnt
),
slot AS (
  SELECT email, closed_count AS slot_closed, created_at AS slot_created, ticket_id AS slot_ticket
  FROM ordered WHERE rn_first = 1
),
val AS (
  SELECT email, first_name, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
         created_count, processed_count, waiting_count, solved_count, closed_count
  FROM ordered WHERE rn_last = 1
),
scored AS (
  SELECT v.*, s.slot_closed, s.slot_created, s.slot_ticket,
         CAST(created_count * 0.0 + processed_count * 1.0 + waiting_count * 0.0 + solved_count * 0.0
              + closed_count * 10.0 AS DOUBLE) AS score
  FROM val v JOIN slot s ON s.email = v.email
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, slot_closed DESC, slot_created ASC NULLS FIRST,
                                    slot_ticket ASC, email ASC) AS INTEGER) AS position,
         CASE row_number() OVER (ORDER BY score DESC, slot_closed DESC, slot_created ASC NULLS FIRST, slot_ticket ASC, email ASC)
           WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' ELSE 'none' END AS tier,
         CASE row_number() OVER (ORDER BY score DESC, slot_closed DESC, slot_created ASC NULLS FIRST, slot_ticket ASC, email ASC)
           WHEN 1 THEN '🥇' WHEN 2 THEN '🥈' WHEN 3 THEN '🥉' ELSE '' END AS badge
  FROM scored
)
SELECT position, email, first_name, created_count, processed_count, waiting_count, solved_count, closed_count,
       score, tier, badge
FROM ranked
