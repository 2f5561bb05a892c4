"""Readers and writers: catalogue tables, dumps, keyed document tables and mark tables."""
