"""Readers and writers: raw exports, the keyed document store, the event log."""
