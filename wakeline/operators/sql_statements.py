"""Plain-SQL statements of what the jobs compute, used to check them on another engine.

The statements are written for DuckDB over the delivered tables registered as
views under their own names (``ais_reports``, ``feed_files``), in a session
whose time zone is UTC.  Each ``.sql`` file in ``sql/`` reads named inputs
(``raw``, ``valid``, ``cleaned``, ``tracks``, ...); :func:`over` binds those
names as common table expressions, so every function here returns one
self-contained statement.  Run-time columns (load and processing times) are
left out: they differ from run to run by design.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def over(inputs: dict[str, str], body: str) -> str:
    """``body`` with each ``name -> sql`` of ``inputs`` bound as a CTE named ``name``."""
    ctes = ",\n".join(f"{name} AS (\nSELECT * FROM (\n{sql}\n)\n)" for name, sql in inputs.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def _base() -> dict[str, str]:
    return {"raw": statement("raw_reports"), "valid": statement("valid_reports"), "cleaned": statement("cleaned_reports")}


def cleaned_reports() -> str:
    b = _base()
    return over({"raw": b["raw"], "valid": b["valid"]}, b["cleaned"])


def _with_cleaned(body: str, **more: str) -> str:
    return over({**_base(), **more}, body)


def _events() -> str:
    return statement("anomaly_events")


def _track_inputs() -> dict[str, str]:
    kept = "SELECT * FROM track_rows WHERE gap_us IS NULL OR gap_us <= 259200000000"
    return {"track_rows": statement("track_rows"), "tracks": kept}


def anomaly_events() -> str:
    return _with_cleaned(_events())


def track_rows() -> str:
    return _with_cleaned("SELECT * FROM track_rows", track_rows=statement("track_rows"))


def vessel_tracks() -> str:
    return _with_cleaned("SELECT * FROM tracks", **_track_inputs())


def _per_query() -> dict[str, str]:
    ev = {"events": _events()}
    tr = _track_inputs()
    summary = {"summary": statement("vessel_summary")}
    latest = {"latest": statement("latest_position")}
    return {
        "rejected_reports": over({"raw": statement("raw_reports")}, statement("rejected_reports")),
        "duplicate_groups": over({"raw": statement("raw_reports"), "valid": statement("valid_reports")},
                                 statement("duplicate_groups")),
        "flag_counts": _with_cleaned(statement("flag_counts")),
        "high_speed_events": _with_cleaned(
            "SELECT mmsi, base_datetime AS position_timestamp, sog FROM cleaned WHERE sog > 60"),
        "duplicate_timestamp_events": _with_cleaned(
            "SELECT mmsi, base_datetime AS position_timestamp, count(*) AS count FROM cleaned "
            "GROUP BY mmsi, base_datetime HAVING count(*) > 1"),
        "cog_jump_events": _with_cleaned(
            "SELECT mmsi, position_timestamp, prev_cog, cur_cog, diff, gap_us // 1000000 AS gap_seconds "
            "FROM events WHERE anomaly_type = 'cog_jump'", **ev),
        "anomaly_events_flat": _with_cleaned(
            "SELECT mmsi, position_timestamp, anomaly_type, CAST(sog AS DECIMAL(5,2)) AS sog, "
            "CAST(diff AS DECIMAL(7,2)) AS diff, CAST(cur_cog AS DECIMAL(5,2)) AS cur_cog, "
            "CAST(prev_cog AS DECIMAL(5,2)) AS prev_cog, CAST(count AS BIGINT) AS count FROM events", **ev),
        "anomaly_counts_by_vessel": _with_cleaned(
            "SELECT mmsi, anomaly_type, count(*) AS events, min(position_timestamp) AS first_at, "
            "max(position_timestamp) AS last_at FROM events GROUP BY mmsi, anomaly_type", **ev),
        "daily_anomaly_counts": _with_cleaned(
            "SELECT CAST(position_timestamp AS DATE) AS day, anomaly_type, count(*) AS events, "
            "count(DISTINCT mmsi) AS vessels FROM events GROUP BY 1, 2", **ev),
        "anomalies_by_vessel_type": _with_cleaned(
            "SELECT s.vessel_type, e.anomaly_type, count(*) AS events, count(DISTINCT e.mmsi) AS vessels "
            "FROM events e LEFT JOIN summary s ON s.mmsi = e.mmsi GROUP BY 1, 2", **ev, **summary),
        "track_leg_metrics": _with_cleaned(
            "SELECT mmsi, position_timestamp, lat, lon, position_sequence, prev_position_timestamp, "
            "hours_since_prev_position, distance_km_from_prev, calculated_speed_knots, course_change_degrees, "
            "speed_difference_knots FROM tracks", **tr),
        "track_running_metrics": _with_cleaned(
            "SELECT mmsi, position_timestamp, position_sequence, cumulative_distance_km, total_positions_in_track, "
            "avg_speed_last_5_positions, running_track_quality_score FROM tracks", **tr),
        "track_labels": _with_cleaned(
            "SELECT mmsi, position_timestamp, position_sequence, track_continuity, movement_classification, "
            "position_quality_score, has_potential_anomaly FROM tracks", **tr),
        "potential_anomalies": _with_cleaned(
            "SELECT mmsi, position_timestamp, position_sequence, coalesce(calculated_speed_knots > 60, false) AS fast, "
            "coalesce(course_change_degrees > 90 AND gap_us <= 300000000, false) AS turn, "
            "coalesce(speed_difference_knots > 30, false) AS mismatch FROM tracks WHERE has_potential_anomaly", **tr),
        "gap_pruned_positions": _with_cleaned(
            "SELECT mmsi, position_timestamp, position_sequence, hours_since_prev_position FROM track_rows "
            "WHERE gap_us > 259200000000", **tr),
        "continuity_movement_matrix": _with_cleaned(
            "SELECT track_continuity, movement_classification, count(*) AS rows, count(DISTINCT mmsi) AS vessels "
            "FROM tracks GROUP BY 1, 2", **tr),
        "daily_distance_by_vessel": _with_cleaned(
            "SELECT mmsi, CAST(position_timestamp AS DATE) AS day, sum(coalesce(distance_km_from_prev, 0)) AS distance_km, "
            "count(*) AS positions, max(calculated_speed_knots) AS max_speed_knots FROM tracks GROUP BY 1, 2", **tr),
        "track_quality_by_vessel": _with_cleaned(statement("track_quality_by_vessel"), **tr),
        "vessel_summary": _with_cleaned(statement("vessel_summary")),
        "latest_position": _with_cleaned(statement("latest_position"), **tr),
        "vessels_without_track": _with_cleaned(
            "SELECT s.mmsi, s.last_seen, count(*) AS cleaned_rows, count(c.flag_reason) AS flagged_rows "
            "FROM summary s JOIN cleaned c ON c.mmsi = s.mmsi "
            "WHERE s.mmsi NOT IN (SELECT mmsi FROM latest) GROUP BY s.mmsi, s.last_seen", **tr, **summary, **latest),
        "top_reporting_vessels": _with_cleaned(statement("top_reporting_vessels")),
        "file_load_summary": _with_cleaned(statement("file_load_summary")),
        "vessel_daily_activity": _with_cleaned(
            "SELECT mmsi, CAST(base_datetime AS DATE) AS day, count(*) AS reports, "
            "count(*) FILTER (WHERE flag_reason IS NULL) AS trusted_reports, min(base_datetime) AS first_report, "
            "max(base_datetime) AS last_report, "
            "1 - (count(*) FILTER (WHERE flag_reason IS NULL)) / count(*) AS flagged_share FROM cleaned GROUP BY 1, 2"),
        "rule_disagreement": _with_cleaned(
            "WITH h AS (SELECT DISTINCT mmsi, position_timestamp FROM tracks WHERE has_potential_anomaly), "
            "e AS (SELECT DISTINCT mmsi, position_timestamp FROM events WHERE anomaly_type IN ('high_speed', 'cog_jump')) "
            "SELECT mmsi, position_timestamp, 'track_only' AS side FROM (SELECT * FROM h EXCEPT SELECT * FROM e) "
            "UNION ALL SELECT mmsi, position_timestamp, 'anomaly_only' FROM (SELECT * FROM e EXCEPT SELECT * FROM h)",
            **tr, **ev),
    }


def query_statements() -> dict[str, str]:
    """Reference SQL per job name, for the jobs whose result plain SQL states exactly."""
    return _per_query()
