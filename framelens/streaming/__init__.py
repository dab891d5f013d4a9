"""Streaming jobs whose results do not depend on arrival order, batch boundaries or restarts.

Frames and verdicts are accepted arbitrarily late, so watermarks cannot be used to evict their
state. Per-frame state is kept small and stored on disk in RocksDB.
"""
