"""Readers of the raw staging tables and the earlier warehouse export, and table sinks."""
