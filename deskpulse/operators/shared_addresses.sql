-- Stored addresses held by two or more accounts.
WITH s AS (
  SELECT email, list_sort(list_distinct(list(user_id))) AS user_ids FROM user_emails
  WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT user_id) >= 2
)
SELECT email, user_ids, lower(email) IN (SELECT lower(email) FROM roster WHERE email IS NOT NULL) AS on_roster FROM s
