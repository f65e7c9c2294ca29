-- Tickets by weekday and hour of opening with their share.
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS tickets,
       count(*) / sum(count(*)) OVER () AS share
FROM tickets WHERE created_at IS NOT NULL GROUP BY 1, 2
