"""wakeline: vessel-position (AIS) analytics on Spark DataFrames.

The library turns delivered AIS position reports into validated, flagged and
typed reports, per-vessel tracks with movement metrics, anomaly events, and
per-request display tracks and GeoJSON, all as DataFrame transformations that
run over a whole fleet at once.

Sub-packages:

* ``sources``   - reading delivered tables, loading the raw table, storing stages
* ``functions`` - column expressions (geodesy, time parsing, labels, GeoJSON)
* ``operators`` - DataFrame -> DataFrame steps (cleaning, tracks, anomalies, ...)
* ``plans``     - skew-safe per-vessel scans and the end-to-end refresh jobs
* ``streaming`` - Structured Streaming versions of the ingest and derive jobs
"""

__version__ = "0.1.0"
