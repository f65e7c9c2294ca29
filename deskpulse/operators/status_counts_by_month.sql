-- Tickets per month of last change and status name.
SELECT date_trunc('month', modified_at) AS month_start,
  CASE status WHEN 1 THEN 'Neu' WHEN 2 THEN 'In Bearbeitung' WHEN 4 THEN 'Wartend' WHEN 5 THEN 'Gelöst'
              WHEN 6 THEN 'Geschlossen' ELSE 'Unbekannt' END AS status_label,
  count(*) AS tickets
FROM tickets WHERE modified_at IS NOT NULL GROUP BY ALL
