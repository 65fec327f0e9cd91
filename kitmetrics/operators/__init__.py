"""Reusable DataFrame operators (cross-tabs, domains, comparisons, labels)."""
