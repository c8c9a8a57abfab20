"""Data sources and sinks: table definitions, streaming connectors and stored results."""
