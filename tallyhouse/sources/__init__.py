"""Readers and writers for the topic, CSV and text files, Parquet tables and relational databases."""
