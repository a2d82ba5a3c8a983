-- Users by the day they were first seen, and how many of them were active on each later day.
WITH active AS (
  SELECT DISTINCT user_id, DATE '1970-01-01' + (ts_s // 86400)::INTEGER AS day FROM user_behavior WHERE user_id IS NOT NULL AND ts_s > 0
), cohorts AS (
  SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day
)
SELECT cohort_day, day - cohort_day AS day_no, cohort_size, count(*) AS active
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY ALL
