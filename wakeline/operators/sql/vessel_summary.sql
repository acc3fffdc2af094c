-- Each vessel's newest cleaned report as its summary (DuckDB dialect), over a view named cleaned.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY base_datetime DESC, lat NULLS LAST, lon NULLS LAST,
        cog NULLS LAST, sog NULLS LAST, heading NULLS LAST, vessel_name NULLS LAST, imo NULLS LAST,
        call_sign NULLS LAST, vessel_type NULLS LAST, length NULLS LAST, width NULLS LAST, draft NULLS LAST,
        cargo NULLS LAST, transceiver_class NULLS LAST) AS rn
    FROM cleaned
)
SELECT mmsi, vessel_name, imo, call_sign, vessel_type, length, width, draft, cargo, transceiver_class,
       base_datetime AS last_seen
FROM ranked WHERE rn = 1
