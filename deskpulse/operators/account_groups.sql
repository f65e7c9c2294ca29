WITH RECURSIVE stored AS (
  SELECT DISTINCT user_id, lower(email) AS address
  FROM user_emails
  WHERE trim(email) <> '' AND user_id IN (SELECT user_id FROM users)
),
links AS (
  SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM stored a JOIN stored b USING (address)
),
reached AS (
  SELECT user_id, user_id AS other FROM users
  UNION
  SELECT r.user_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT u.user_id, g.group_id, g.accounts
FROM users u
JOIN (SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS accounts FROM reached GROUP BY user_id) g USING (user_id)
