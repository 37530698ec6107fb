"""Writers for Parquet, CSV, JSON and the session catalog, with matching readers."""
