"""DataFrame -> DataFrame steps of the AIS pipeline."""
