"""Reading delivered tables, loading the raw report table and storing derived stages."""
