-- Per announced file: delivered, valid and flagged rows and their time range (DuckDB dialect),
-- over feed_files, a view named raw and a view named cleaned (with source_file).
WITH delivered AS (SELECT source_file, count(*) AS rows FROM raw GROUP BY source_file),
per_file AS (
    SELECT source_file, count(*) AS valid_rows, count(flag_reason) AS flagged_rows,
           min(base_datetime) AS first_report, max(base_datetime) AS last_report
    FROM cleaned GROUP BY source_file
)
SELECT f.file_name, f.feed, f.landed_at, coalesce(d.rows, 0) AS rows, coalesce(p.valid_rows, 0) AS valid_rows,
       coalesce(p.flagged_rows, 0) AS flagged_rows, p.first_report, p.last_report
FROM feed_files f
LEFT JOIN delivered d ON d.source_file = f.file_name
LEFT JOIN per_file p ON p.source_file = f.file_name
