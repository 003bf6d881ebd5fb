"""Reusable DataFrame operators: placement preparation, rankings, skew-safe
ordered scans, region lookup, graph iterations."""
