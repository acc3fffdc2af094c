-- Reports that pass validation (DuckDB dialect), over a view named raw.
SELECT * FROM raw
WHERE MMSI IS NOT NULL AND BaseDateTime IS NOT NULL
  AND MMSI BETWEEN 100000000 AND 999999999
  AND LAT IS NOT NULL AND LON IS NOT NULL
  AND LAT BETWEEN -90.0 AND 90.0 AND LON BETWEEN -180.0 AND 180.0
