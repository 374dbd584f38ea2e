SELECT city, present + INTERVAL 1 HOUR AS gap_start,
       lead(present) OVER (PARTITION BY city ORDER BY present) - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', gap_start, gap_end) + 1 AS missing_hours
FROM (SELECT DISTINCT city, date_trunc('hour', recorded_at) AS present
      FROM {{silver_hourly}} WHERE city IS NOT NULL)
QUALIFY missing_hours > 0
