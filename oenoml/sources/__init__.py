"""Readers: lab tables, raw upload lines, delimited files, model directories."""
