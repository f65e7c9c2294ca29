-- Tickets last changed in the week of 2024-01-17, both bounds inclusive.
WITH bounds AS (
  SELECT CAST(date_trunc('week', DATE '2024-01-17') AS TIMESTAMP) AS s,
         CAST(date_trunc('week', DATE '2024-01-17') AS TIMESTAMP) + INTERVAL 4 DAY + INTERVAL 86399 SECOND AS e
),
wk AS (SELECT t.ticket_id, t.title, t.created_at, t.modified_at, t.solved_at, t.status, t.creator_id, t.last_updater_id FROM tickets t, bounds b WHERE t.modified_at BETWEEN b.s AND b.e)
SELECT * FROM wk
