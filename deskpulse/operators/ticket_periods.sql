-- Reporting week, month and year of every ticket by its last change.
SELECT ticket_id,
  date_trunc('week', modified_at) AS week_start,
  date_trunc('week', modified_at) + INTERVAL 4 DAY + INTERVAL 86399 SECOND AS week_end,
  modified_at <= date_trunc('week', modified_at) + INTERVAL 4 DAY + INTERVAL 86399 SECOND AS in_week,
  strftime(date_trunc('week', modified_at), '%d.%m.%Y') || ' bis '
    || strftime(date_trunc('week', modified_at) + INTERVAL 4 DAY, '%d.%m.%Y') AS week_caption,
  date_trunc('month', modified_at) AS month_start,
  CAST(last_day(modified_at) AS TIMESTAMP) + INTERVAL 86399 SECOND AS month_end,
  strftime(modified_at, '%m.%Y') AS month_caption,
  date_trunc('year', modified_at) AS year_start,
  date_trunc('year', modified_at) + INTERVAL 1 YEAR - INTERVAL 1 SECOND AS year_end,
  strftime(modified_at, '%Y') AS year_caption
FROM tickets
