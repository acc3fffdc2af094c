-- Cleaned reports and vessels per data-quality flag (DuckDB dialect), over a view named cleaned.
WITH labels(label) AS (
    VALUES ('zero_position'), ('missing_non_critical'), ('exact_duplicate'), ('same_time_diff_position'), ('none')
),
items AS (
    SELECT mmsi, unnest(CASE WHEN flag_reason IS NULL THEN ['none'] ELSE string_split(flag_reason, ',') END) AS label
    FROM cleaned
)
SELECT l.label, CAST(count(i.mmsi) AS BIGINT) AS rows, CAST(count(DISTINCT i.mmsi) AS BIGINT) AS vessels
FROM labels l LEFT JOIN items i ON i.label = l.label
GROUP BY l.label
