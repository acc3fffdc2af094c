-- (MMSI, time text) groups held by more than one valid report (DuckDB dialect), over a view named valid.
SELECT MMSI AS mmsi, BaseDateTime AS base_datetime_text, count(*) AS record_count,
       count(DISTINCT (LAT, LON)) AS unique_positions
FROM valid GROUP BY MMSI, BaseDateTime HAVING count(*) > 1
