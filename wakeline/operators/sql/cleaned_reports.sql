-- Cleaned report table (DuckDB dialect), over a view named valid; needs a UTC session time zone.
SELECT
    MMSI AS mmsi,
    timezone('UTC', BaseDateTime::TIMESTAMPTZ) AS base_datetime,
    LAT::DECIMAL(10,6) AS lat, LON::DECIMAL(10,6) AS lon, SOG::DECIMAL(5,2) AS sog, COG::DECIMAL(5,2) AS cog,
    round_even(Heading, 0)::INTEGER AS heading,
    lower(nullif(trim(VesselName, ' '), '')) AS vessel_name,
    upper(nullif(trim(CallSign, ' '), '')) AS call_sign,
    nullif(regexp_extract(IMO, '^ *(IMO[0-9]{7}) *$', 1), '') AS imo,
    round_even(VesselType, 0)::INTEGER AS vessel_type, round_even(Status, 0)::INTEGER AS status,
    Length::DECIMAL(6,2) AS length, Width::DECIMAL(5,2) AS width, Draft::DECIMAL(4,2) AS draft,
    nullif(round_even(Cargo, 0)::INTEGER, 0) AS cargo,
    nullif(trim(TransceiverClass, ' '), '') AS transceiver_class,
    nullif(array_to_string(list_filter([
        if((LAT, LON) = (0, 0), 'zero_position', NULL),
        if(VesselName IS NULL OR IMO IS NULL OR CallSign IS NULL OR VesselType IS NULL OR Length IS NULL OR Width IS NULL
           OR Draft IS NULL OR Cargo IS NULL, 'missing_non_critical', NULL),
        if(count(*) OVER same = 1, NULL,
           if(min((LAT, LON)) OVER same = max((LAT, LON)) OVER same, 'exact_duplicate', 'same_time_diff_position'))
    ], lambda label: label IS NOT NULL), ','), '') AS flag_reason,
    count(*) OVER same AS duplicate_count,
    LON AS point_lon, LAT AS point_lat, source_file
FROM valid
WINDOW same AS (PARTITION BY MMSI, BaseDateTime)
