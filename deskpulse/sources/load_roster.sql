-- Distinct stored roster addresses with the greatest name given for each.
SELECT email, max(roster_name) AS roster_name FROM roster WHERE email IS NOT NULL GROUP BY email
