-- Each request resolved to its period bounds, label and caption.
SELECT request_id, valid,
  CASE WHEN valid THEN CASE period WHEN 'week' THEN date_trunc('week', CAST(as_of AS TIMESTAMP))
                                   WHEN 'month' THEN date_trunc('month', CAST(as_of AS TIMESTAMP))
                                   ELSE date_trunc('year', CAST(as_of AS TIMESTAMP)) END END AS period_start,
  CASE WHEN valid THEN CASE period WHEN 'week' THEN date_trunc('week', CAST(as_of AS TIMESTAMP)) + INTERVAL 4 DAY + INTERVAL 86399 SECOND
                                   WHEN 'month' THEN CAST(last_day(as_of) AS TIMESTAMP) + INTERVAL 86399 SECOND
                                   ELSE date_trunc('year', CAST(as_of AS TIMESTAMP)) + INTERVAL 1 YEAR - INTERVAL 1 SECOND END END AS period_end,
  CASE WHEN valid THEN CASE period WHEN 'week' THEN 'Woche' WHEN 'month' THEN 'Monat' ELSE 'Jahr' END END AS label,
  CASE WHEN valid THEN CASE period
    WHEN 'week' THEN strftime(date_trunc('week', CAST(as_of AS TIMESTAMP)), '%d.%m.%Y') || ' bis '
                     || strftime(date_trunc('week', CAST(as_of AS TIMESTAMP)) + INTERVAL 4 DAY, '%d.%m.%Y')
    WHEN 'month' THEN strftime(as_of, '%m.%Y') ELSE strftime(as_of, '%Y') END END AS caption
FROM (SELECT *, coalesce(period IN ('week', 'month', 'year') AND as_of IS NOT NULL, false) AS valid FROM report_requests)
