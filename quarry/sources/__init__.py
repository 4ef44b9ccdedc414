"""Readers: service tables, text formats, JDBC and custom stream sources."""
