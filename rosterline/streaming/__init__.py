"""Structured Streaming versions of the batch jobs.

Each job starts and returns a query. With an ``interval`` it runs until stopped; otherwise it processes
all available data and terminates. Restarting from the same checkpoint neither loses nor duplicates input.
No job sets an event-time watermark, because late rows must never be dropped.
"""
