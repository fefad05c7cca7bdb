"""Typed readers and writers: tables, files, envelopes, versioned sets."""
