"""Column expressions: geodesy, time handling, ordering, labels and GeoJSON."""
