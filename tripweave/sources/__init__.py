"""Readers with declared schemas, feed cleaning and partitioned sinks."""
