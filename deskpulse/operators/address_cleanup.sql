-- One row per account and trimmed, lower-cased address.
WITH c AS (
  SELECT user_id, email, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm FROM user_emails
  WHERE email IS NOT NULL
)
SELECT c.user_id, c.email_norm, count(DISTINCT c.email) AS variants, count(*) AS rows,
       c.user_id IN (SELECT user_id FROM users) AS known_user
FROM c WHERE c.email_norm <> '' GROUP BY c.user_id, c.email_norm
