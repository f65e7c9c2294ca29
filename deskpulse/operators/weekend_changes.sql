-- Per week, tickets last changed on its Saturday or Sunday.
SELECT date_trunc('week', modified_at) AS week_start, count(*) AS tickets
FROM tickets WHERE isodow(modified_at) IN (6, 7) GROUP BY 1
