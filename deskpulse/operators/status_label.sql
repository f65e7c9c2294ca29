-- Status code with its German name.
SELECT ticket_id, status,
  CASE status WHEN 1 THEN 'Neu' WHEN 2 THEN 'In Bearbeitung' WHEN 4 THEN 'Wartend' WHEN 5 THEN 'Gelöst'
              WHEN 6 THEN 'Geschlossen' ELSE 'Unbekannt' END AS status_label
FROM tickets
