"""Structured Streaming versions of the jobs.

No query uses a watermark, because rows can arrive months late and must not be dropped. Every
query resumes from its checkpoint without losing or duplicating rows.
"""
