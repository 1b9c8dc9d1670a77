"""Structured Streaming twins of the batch jobs: statement ingest, budget
alerts, unread alert counts and classifier monitoring."""
