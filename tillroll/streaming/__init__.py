"""Structured Streaming jobs that incrementally update tables from order lines and carts.

Each job produces the same final rows as its batch equivalent, regardless of micro-batch boundaries, late-arriving
data or restarts with the same output folder.
"""
