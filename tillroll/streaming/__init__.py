"""Structured Streaming queries that update stored tables incrementally.

Rows can arrive weeks late and must still be counted, so there are no watermarks. Every query keeps its
checkpoint alongside its tables. Writes are idempotent: a replayed batch is either skipped by the tables that
already committed it, or upserts the same totals again. A query stopped at any point therefore resumes without
losing or duplicating rows.
"""
