WITH cohorts AS (
    SELECT editor_name, min(dt) AS cohort_day, count(*) OVER (PARTITION BY min(dt)) AS cohort_size
    FROM ${distinct_edits} WHERE editor_name IS NOT NULL GROUP BY editor_name
)
SELECT cohort_day, (dt - cohort_day)::INT AS days_later, count(DISTINCT editor_name) AS active_editors, cohort_size,
       active_editors / cohort_size AS retention
FROM ${distinct_edits} JOIN cohorts USING (editor_name)
GROUP BY cohort_day, days_later, cohort_size
