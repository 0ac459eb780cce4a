"""Structured Streaming jobs that update tables incrementally as files land.

Rows can arrive days late and must never be dropped, so the jobs use no watermarks. State that
grows with contact volume is kept in time-partitioned tables, and each micro-batch reads only
the time range around its own rows. Each job processes the available files and then stops; the
next run resumes from its checkpoint.
"""
