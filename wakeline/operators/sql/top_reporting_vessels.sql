-- The 20 vessels with the most cleaned reports and their share (DuckDB dialect), over a view named cleaned.
WITH per AS (SELECT mmsi, count(*) AS reports FROM cleaned GROUP BY mmsi),
ranked AS (SELECT *, row_number() OVER (ORDER BY reports DESC, mmsi) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, mmsi, reports, reports / (SELECT count(*) FROM cleaned) AS share
FROM ranked WHERE rank <= 20
