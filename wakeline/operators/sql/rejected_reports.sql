-- Raw reports validation drops, with the first failing check (DuckDB dialect), over a view named raw.
SELECT MMSI, BaseDateTime, LAT, LON, SOG, COG, Heading, VesselName, IMO, CallSign, VesselType, Status,
       Length, Width, Draft, Cargo, TransceiverClass, source_file,
       CASE WHEN MMSI IS NULL THEN 'mmsi_missing'
            WHEN MMSI NOT BETWEEN 100000000 AND 999999999 THEN 'mmsi_range'
            WHEN BaseDateTime IS NULL THEN 'time_missing'
            WHEN LAT IS NULL THEN 'lat_missing'
            WHEN LON IS NULL THEN 'lon_missing'
            WHEN LAT NOT BETWEEN -90.0 AND 90.0 THEN 'lat_range'
            ELSE 'lon_range' END AS reason
FROM raw
WHERE NOT (MMSI IS NOT NULL AND BaseDateTime IS NOT NULL AND MMSI BETWEEN 100000000 AND 999999999
           AND LAT IS NOT NULL AND LON IS NOT NULL AND LAT BETWEEN -90.0 AND 90.0 AND LON BETWEEN -180.0 AND 180.0)
