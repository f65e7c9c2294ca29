-- Calendar month of every ticket's last change.
SELECT ticket_id, modified_at,
  date_trunc('month', modified_at) AS period_start,
  CAST(last_day(modified_at) AS TIMESTAMP) + INTERVAL 86399 SECOND AS period_end
FROM tickets
