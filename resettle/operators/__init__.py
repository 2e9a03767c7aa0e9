"""Reusable DataFrame operators: scope, pair grid, contract and group assignment."""
