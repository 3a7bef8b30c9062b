"""Sources and sinks: landed raw files, stored layer tables, upserts."""
