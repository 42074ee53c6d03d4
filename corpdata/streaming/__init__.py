"""Incremental jobs: gold and the work ledger kept current as rows land."""
