"""The extracts, the settlement chain, checks, diagnostics, metered side, exports and full runs."""
