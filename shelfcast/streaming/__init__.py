"""Streaming jobs that update tables incrementally as files arrive.

Rows can arrive months late and must not be dropped, so the jobs use no event-time watermarks. All writes are
idempotent, so replaying a batch after an interruption is safe. Rerunning a job on the same output folder
processes only new files.
"""
