"""Stored tables, per-pair report bundles and values-only workbooks."""
