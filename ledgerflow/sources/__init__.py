"""Readers and writers: landing tables, CSV exports, stored layers, reports,
serving tables."""
