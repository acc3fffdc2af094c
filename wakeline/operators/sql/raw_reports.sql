-- Delivered reports with missing-value tokens and NaN as NULL (DuckDB dialect), over ais_reports.
SELECT
    MMSI,
    CASE WHEN BaseDateTime IN ('', 'NA', 'N/A', 'NULL', 'None', 'nan', 'null', 'n/a', '#N/A', '<NA>', 'NaN', '-nan') THEN NULL ELSE BaseDateTime END AS BaseDateTime,
    CASE WHEN isnan(LAT) THEN NULL ELSE LAT END AS LAT,
    CASE WHEN isnan(LON) THEN NULL ELSE LON END AS LON,
    CASE WHEN isnan(SOG) THEN NULL ELSE SOG END AS SOG,
    CASE WHEN isnan(COG) THEN NULL ELSE COG END AS COG,
    CASE WHEN isnan(Heading) THEN NULL ELSE Heading END AS Heading,
    CASE WHEN VesselName IN ('', 'NA', 'N/A', 'NULL', 'None', 'nan', 'null', 'n/a', '#N/A', '<NA>', 'NaN', '-nan') THEN NULL ELSE VesselName END AS VesselName,
    CASE WHEN IMO IN ('', 'NA', 'N/A', 'NULL', 'None', 'nan', 'null', 'n/a', '#N/A', '<NA>', 'NaN', '-nan') THEN NULL ELSE IMO END AS IMO,
    CASE WHEN CallSign IN ('', 'NA', 'N/A', 'NULL', 'None', 'nan', 'null', 'n/a', '#N/A', '<NA>', 'NaN', '-nan') THEN NULL ELSE CallSign END AS CallSign,
    CASE WHEN isnan(VesselType) THEN NULL ELSE VesselType END AS VesselType,
    CASE WHEN isnan(Status) THEN NULL ELSE Status END AS Status,
    CASE WHEN isnan(Length) THEN NULL ELSE Length END AS Length,
    CASE WHEN isnan(Width) THEN NULL ELSE Width END AS Width,
    CASE WHEN isnan(Draft) THEN NULL ELSE Draft END AS Draft,
    CASE WHEN isnan(Cargo) THEN NULL ELSE Cargo END AS Cargo,
    CASE WHEN TransceiverClass IN ('', 'NA', 'N/A', 'NULL', 'None', 'nan', 'null', 'n/a', '#N/A', '<NA>', 'NaN', '-nan') THEN NULL ELSE TransceiverClass END AS TransceiverClass,
    source_file
FROM ais_reports
