"""Data sources and sinks: tables, logs, topics, the web API and the database."""
