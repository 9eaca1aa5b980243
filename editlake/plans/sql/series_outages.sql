SELECT lag(minute) OVER in_time + INTERVAL 1 MINUTE AS gap_start, minute AS gap_end,
       date_diff('minute', lag(minute) OVER in_time, minute) - 1 AS missing_minutes,
       lag(edits_per_minute) OVER in_time AS edits_before, edits_per_minute AS edits_after
FROM ${minute_series}
WINDOW in_time AS (ORDER BY minute)
QUALIFY missing_minutes > 0
