"""Execution plans shared by several jobs: the skew-safe per-vessel scan and the refresh jobs."""
