"""Readers and writers: the raw event log, the city file, landing deliveries, mart snapshots."""
