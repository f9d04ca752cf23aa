"""Structured Streaming jobs that keep merged orders, first-call mining and
the monthly report current as data arrives."""
