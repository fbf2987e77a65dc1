"""The three layers: loading raw tables, staging them, and building the analytics tables."""
