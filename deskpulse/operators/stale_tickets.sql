-- Open tickets unchanged for at least 30 whole days before 2025-06-30.
SELECT t.ticket_id, t.status, t.modified_at,
  CAST(floor(date_sub('second', t.modified_at, TIMESTAMP '2025-06-30 00:00:00') / 86400.0) AS BIGINT) AS idle_days,
  t.last_updater_id, u.first_name AS updater_first_name, u.last_name AS updater_last_name
FROM tickets t LEFT JOIN users u ON u.user_id = t.last_updater_id
WHERE t.status IN (1, 2, 3, 4) AND t.modified_at IS NOT NULL
  AND floor(date_sub('second', t.modified_at, TIMESTAMP '2025-06-30 00:00:00') / 86400.0) >= 30
