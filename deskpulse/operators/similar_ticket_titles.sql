-- Same creator, at most 7 days apart, Jaccard similarity of subject terms at least 0.8; brute force.
WITH d AS (
  SELECT ticket_id, creator_id, created_at,
         list_distinct(list_filter(regexp_split_to_array(lower(title), '[^\p{L}\p{Nd}]+'), lambda x: length(x) >= 2)) AS terms
  FROM tickets WHERE creator_id IS NOT NULL AND created_at IS NOT NULL AND title IS NOT NULL
),
p AS (
  SELECT a.ticket_id AS first_id, b.ticket_id AS second_id,
         len(list_intersect(a.terms, b.terms)) AS shared, len(a.terms) + len(b.terms) - len(list_intersect(a.terms, b.terms)) AS uni
  FROM d a JOIN d b ON a.creator_id = b.creator_id AND a.ticket_id < b.ticket_id
  WHERE len(a.terms) > 0 AND len(b.terms) > 0 AND abs(date_sub('second', a.created_at, b.created_at)) <= 7 * 86400
)
SELECT first_id, second_id, shared / uni AS jaccard FROM p WHERE shared * 5 >= uni * 4
