"""Readers and writers. Paths may be on any file system that Spark can access."""
