-- Every ticket with status name, handling time and the full names of creator and last updater.
WITH names AS (SELECT user_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name FROM users),
t AS (SELECT *, abs(date_sub('second', created_at, solved_at)) AS d FROM tickets)
SELECT t.ticket_id, t.title, t.status,
  CASE t.status WHEN 1 THEN 'Neu' WHEN 2 THEN 'In Bearbeitung' WHEN 4 THEN 'Wartend' WHEN 5 THEN 'Gelöst'
                WHEN 6 THEN 'Geschlossen' ELSE 'Unbekannt' END AS status_label,
  CASE WHEN t.solved_at IS NULL THEN 'Noch nicht abgeschlossen'
       WHEN t.created_at IS NULL THEN NULL
       WHEN d >= 86400 THEN CAST(d // 86400 AS VARCHAR) || ' Tage, ' || CAST((d % 86400) // 3600 AS VARCHAR) || ' Stunden'
       WHEN d >= 3600 THEN CAST(d // 3600 AS VARCHAR) || ' Stunden, ' || CAST((d % 3600) // 60 AS VARCHAR) || ' Minuten'
       ELSE CAST(d // 60 AS VARCHAR) || ' Minuten' END AS handling_time,
  c.full_name AS creator_name, u.full_name AS updater_name
FROM t LEFT JOIN names c ON c.user_id = t.creator_id LEFT JOIN names u ON u.user_id = t.last_updater_id
