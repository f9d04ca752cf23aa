"""Spark jobs that clean, load and report on an online shop's data.

The shop's raw extracts (users, support calls, orders, order lines, products,
categories and landed REST API responses) are turned into clean, constrained
tables and three reporting views. Every job is a DataFrame plan, so Catalyst
prunes columns, pushes filters into the Parquet scans and picks the join
strategy at run time.
"""

__all__ = ["schema", "session"]
