"""Readers and writers: named tables, landed corpus files, and persisted vector indexes."""
