WITH s AS (SELECT regexp_replace(centre_no, '(^|[^0-9])0+', '', 'g') AS centre_no, candidate_id, submitted_at FROM centre_grades),
b AS (
  SELECT *, coalesce(submitted_at - lag(submitted_at) OVER (PARTITION BY centre_no ORDER BY submitted_at) >= INTERVAL 60 MINUTE, TRUE) AS begins FROM s
),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY centre_no ORDER BY submitted_at ROWS UNBOUNDED PRECEDING) AS sitting FROM b)
SELECT centre_no, min(submitted_at) AS started_at, max(submitted_at) AS ended_at, count(*) AS n_rows, count(DISTINCT candidate_id) AS n_candidates
FROM n GROUP BY centre_no, sitting
