"""Structured Streaming jobs that incrementally update stored tables as files and messages arrive.

Late messages must not be dropped and duplicates can arrive arbitrarily far apart, so no job sets a watermark.
State therefore grows with the feed, and is kept in RocksDB unless the session configures another state store.
"""
