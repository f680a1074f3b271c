"""Sources and sinks: landed tables, extracts, raw history."""
