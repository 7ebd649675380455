"""Sources and sinks: tables, the broker topic, the raw zone and files."""
