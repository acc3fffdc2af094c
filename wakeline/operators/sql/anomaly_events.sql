-- Anomaly events in plain SQL (DuckDB dialect) over a view named cleaned.
-- Payload fields are spread over columns instead of JSON text.
WITH ordered AS (
    SELECT mmsi, base_datetime, cog,
        lag(cog) OVER w AS prev_cog,
        lag(base_datetime) OVER w AS prev_t
    FROM cleaned
    WINDOW w AS (PARTITION BY mmsi ORDER BY base_datetime, lat NULLS LAST, lon NULLS LAST,
                 cog NULLS LAST, sog NULLS LAST, heading NULLS LAST)
),
jumps AS (
    SELECT mmsi, base_datetime, cog, prev_cog,
        CAST(least(abs(cog - prev_cog), 360 - abs(cog - prev_cog)) AS DECIMAL(7,2)) AS diff,
        date_diff('microsecond', prev_t, base_datetime) AS gap_us
    FROM ordered
    WHERE prev_cog IS NOT NULL AND cog IS NOT NULL
)
SELECT mmsi, base_datetime AS position_timestamp, 'high_speed' AS anomaly_type,
       sog, NULL AS diff, NULL AS cur_cog, NULL AS prev_cog, NULL AS count, NULL AS gap_us
FROM cleaned WHERE sog > 60
UNION ALL
SELECT mmsi, base_datetime, 'cog_jump', NULL, diff, cog, prev_cog, NULL, gap_us
FROM jumps WHERE gap_us <= 300000000 AND diff > 90
UNION ALL
SELECT mmsi, base_datetime, 'duplicate_mmsi_timestamp', NULL, NULL, NULL, NULL, count(*), NULL
FROM cleaned GROUP BY mmsi, base_datetime HAVING count(*) > 1
