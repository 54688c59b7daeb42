"""Readers and writers: input tables, CSV exports, stored tables and reports."""
