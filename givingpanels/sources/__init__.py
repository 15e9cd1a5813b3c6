"""Readers and writers: typed table scans, the yearly estimate line parser, sinks."""
