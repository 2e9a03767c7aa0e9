"""Preparation of text corpora for language-model training: filters, scans, tokenisation and sharding."""
