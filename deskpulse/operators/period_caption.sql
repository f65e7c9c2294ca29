-- Label and caption of every ticket's week, month and year.
SELECT ticket_id, 'week' AS period,
  CASE WHEN modified_at IS NOT NULL THEN 'Woche' END AS label,
  strftime(date_trunc('week', modified_at), '%d.%m.%Y') || ' bis '
    || strftime(date_trunc('week', modified_at) + INTERVAL 4 DAY, '%d.%m.%Y') AS caption
FROM tickets
UNION ALL
SELECT ticket_id, 'month', CASE WHEN modified_at IS NOT NULL THEN 'Monat' END, strftime(modified_at, '%m.%Y') FROM tickets
UNION ALL
SELECT ticket_id, 'year', CASE WHEN modified_at IS NOT NULL THEN 'Jahr' END, strftime(modified_at, '%Y') FROM tickets
