"""Reusable table operators: keyed writes, global order, as-of join, robust statistics."""
