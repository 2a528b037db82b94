"""Data sources and sinks: tables, files, remote services and language models."""
