-- Calendar year of every ticket's last change.
SELECT ticket_id, modified_at,
  date_trunc('year', modified_at) AS period_start,
  date_trunc('year', modified_at) + INTERVAL 1 YEAR - INTERVAL 1 SECOND AS period_end
FROM tickets
