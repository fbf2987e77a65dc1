"""Streaming jobs that keep tables up to date as rows arrive.

Rows may be redelivered, updated or arrive a year late, and all must be processed. These streams
therefore use no watermarks, and results are independent of arrival order, micro-batch boundaries
and restarts.
"""
