-- Handling time in words from opening to solving.
SELECT ticket_id,
  CASE WHEN solved_at IS NULL THEN 'Noch nicht abgeschlossen'
       WHEN created_at IS NULL THEN NULL
       WHEN d >= 86400 THEN CAST(d // 86400 AS VARCHAR) || ' Tage, ' || CAST((d % 86400) // 3600 AS VARCHAR) || ' Stunden'
       WHEN d >= 3600 THEN CAST(d // 3600 AS VARCHAR) || ' Stunden, ' || CAST((d % 3600) // 60 AS VARCHAR) || ' Minuten'
       ELSE CAST(d // 60 AS VARCHAR) || ' Minuten' END AS handling_time
FROM (SELECT *, abs(date_sub('second', created_at, solved_at)) AS d FROM tickets)
