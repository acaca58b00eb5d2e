"""Writers for CSV reports, Parquet outputs and the telemetry topic."""
