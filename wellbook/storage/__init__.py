"""Sinks and working storage on any file system that Spark supports."""
