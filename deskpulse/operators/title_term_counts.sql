-- The twenty most frequent subject terms per month of opening.
WITH d AS (
  SELECT date_trunc('month', created_at) AS month_start,
         unnest(list_distinct(list_filter(regexp_split_to_array(lower(title), '[^\p{L}\p{Nd}]+'), lambda x: length(x) >= 2))) AS term
  FROM tickets WHERE created_at IS NOT NULL AND title IS NOT NULL
),
c AS (SELECT month_start, term, count(*) AS tickets FROM d GROUP BY ALL)
SELECT month_start, rank, term, tickets FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY tickets DESC, term) AS INTEGER) AS rank FROM c
) WHERE rank <= 20
