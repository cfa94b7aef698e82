"""Idempotent batch jobs that write to a destination directory."""
