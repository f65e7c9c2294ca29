-- Same creator, same subject normal form, opened at most an hour apart; brute force.
WITH n AS (
  SELECT ticket_id, creator_id, created_at,
         lower(regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
  FROM tickets WHERE creator_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT a.ticket_id AS first_id, b.ticket_id AS second_id, a.creator_id,
       abs(date_sub('second', a.created_at, b.created_at)) AS gap_seconds
FROM n a JOIN n b ON a.creator_id = b.creator_id AND a.norm = b.norm AND a.ticket_id < b.ticket_id
WHERE a.norm IS NOT NULL AND a.norm <> '' AND abs(date_sub('second', a.created_at, b.created_at)) <= 3600
