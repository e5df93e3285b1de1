"""Readers for landed tables and topic logs, and writers for the sinks."""
