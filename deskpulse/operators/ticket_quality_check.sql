-- Tickets and the validation rules they fail.
WITH t AS (
  SELECT t.*, t.last_updater_id IN (SELECT user_id FROM users) AS up_known,
         t.creator_id IN (SELECT user_id FROM users) AS cr_known
  FROM tickets t
)
SELECT ticket_id, 'no_modified' AS reason FROM t WHERE modified_at IS NULL
UNION ALL SELECT ticket_id, 'no_created' FROM t WHERE created_at IS NULL
UNION ALL SELECT ticket_id, 'modified_before_created' FROM t WHERE modified_at < created_at
UNION ALL SELECT ticket_id, 'unknown_status' FROM t WHERE status IS NULL OR status NOT BETWEEN 1 AND 6
UNION ALL SELECT ticket_id, 'unknown_updater' FROM t WHERE last_updater_id IS NULL OR NOT up_known
UNION ALL SELECT ticket_id, 'unknown_creator' FROM t WHERE creator_id IS NULL OR NOT cr_known
UNION ALL SELECT ticket_id, 'solved_without_time' FROM t WHERE status IN (5, 6) AND solved_at IS NULL
