"""Readers and writers: input tables, raw CSV exports, loader files and the
versioned table store."""
