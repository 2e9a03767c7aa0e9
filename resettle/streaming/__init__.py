"""Structured Streaming versions of the monthly billed and definitive sums."""
