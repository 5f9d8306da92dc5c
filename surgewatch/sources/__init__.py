"""Readers and writers: raw logs, JSON-lines events, topic archives, metrics store."""
