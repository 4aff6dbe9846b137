"""Readers and writers: stored tables, the trade topic, the keyed store, publishing."""
