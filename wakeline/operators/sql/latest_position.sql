-- Each tracked vessel's newest track row (DuckDB dialect), over a view named tracks.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY position_timestamp DESC, lat NULLS LAST,
        lon NULLS LAST, cog NULLS LAST, sog NULLS LAST, heading NULLS LAST) AS rn
    FROM tracks
)
SELECT mmsi, position_timestamp AS timestamp, lat, lon, sog, cog, heading FROM ranked WHERE rn = 1
