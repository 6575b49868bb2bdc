"""Readers: project tables, message streams and prompt files."""
