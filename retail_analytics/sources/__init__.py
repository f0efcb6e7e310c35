"""Readers and writers: fixed-schema tables, text logs, binary config files, layouts."""
