"""Sources and sinks: landed tables, report files and curated outputs."""
