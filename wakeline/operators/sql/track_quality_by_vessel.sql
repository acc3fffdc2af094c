-- Per vessel track quality summary (DuckDB dialect), over a view named tracks.
SELECT mmsi, count(*) AS positions, max(position_sequence) AS last_sequence,
       arg_max(cumulative_distance_km, position_sequence) AS total_distance_km,
       arg_max(running_track_quality_score, position_sequence) AS final_quality,
       avg(position_quality_score) AS mean_quality,
       count(*) FILTER (WHERE has_potential_anomaly) AS potential_anomalies
FROM tracks GROUP BY mmsi
