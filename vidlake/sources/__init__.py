"""Sources and sinks: landed tables, the metrics lake, the event topic."""
