-- Tickets with a solve time and an open status.
SELECT ticket_id, status, solved_at, modified_at FROM tickets
WHERE solved_at IS NOT NULL AND status IN (1, 2, 3, 4)
