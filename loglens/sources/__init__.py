"""Readers and writers: input tables, line files, streams, sinks."""
