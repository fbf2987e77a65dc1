"""Readers and writers for input directories, CSV deliveries and lake tables."""
