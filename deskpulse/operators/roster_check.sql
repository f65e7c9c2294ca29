-- Accounts and address rows reached by each distinct roster address.
WITH entries AS (
  SELECT email, list_sort(list_distinct(list(roster_name) FILTER (WHERE roster_name IS NOT NULL))) AS roster_names
  FROM roster WHERE email IS NOT NULL GROUP BY email
),
rows AS (
  SELECT lower(ue.email) AS k, ue.user_id FROM user_emails ue JOIN users u ON u.user_id = ue.user_id
  WHERE ue.email IS NOT NULL
),
per_key AS (SELECT k, list_sort(list_distinct(list(user_id))) AS user_ids, count(*) AS address_rows FROM rows GROUP BY k)
SELECT e.email, coalesce(p.user_ids, CAST([] AS BIGINT[])) AS user_ids,
       CAST(coalesce(p.address_rows, 0) AS BIGINT) AS address_rows, coalesce(e.roster_names, CAST([] AS VARCHAR[])) AS roster_names
FROM entries e LEFT JOIN per_key p ON p.k = lower(e.email)
