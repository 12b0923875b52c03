"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Deduplication keys and running aggregates live in Spark's state store. Sheets and trials can arrive
months late and must still be processed, so no job sets a watermark. Every job resumes from its
checkpoint without losing or duplicating rows.
"""
