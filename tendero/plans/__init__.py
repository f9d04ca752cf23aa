"""End-to-end plans: reporting views, user repair, constrained loading,
linked extraction, merges of landed data and the nightly refresh."""
