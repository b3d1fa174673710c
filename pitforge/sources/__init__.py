"""Sources and sinks: declared table schemas, landed payloads and pages, table writers."""
