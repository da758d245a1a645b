"""Structured Streaming versions of the first-level aggregates and feed
monitors: the same rules as the batch jobs, kept up to date as export
files arrive."""
