"""Readers and writers: warehouse tables, archive files, delimited text, the stop list."""
