"""Idempotent batch jobs that read and write tables and files."""
