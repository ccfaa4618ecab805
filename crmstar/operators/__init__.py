"""Relational operators of the build: staging, enrichment, dimensions, calendar,
facts, reports, checks, incremental loads, history and hierarchy walks."""
