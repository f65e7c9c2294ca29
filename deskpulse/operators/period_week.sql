-- Working week (Monday 00:00:00 to Friday 23:59:59) of every ticket's last change.
SELECT ticket_id, modified_at,
  date_trunc('week', modified_at) AS period_start,
  date_trunc('week', modified_at) + INTERVAL 4 DAY + INTERVAL 86399 SECOND AS period_end
FROM tickets
