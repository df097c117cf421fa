"""Readers and writers: named input tables, NDJSON item lines, the listing store."""
