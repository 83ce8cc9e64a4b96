"""Structured Streaming jobs that incrementally update features, loan statuses and decisions.

They share their logic with the batch jobs. They use no watermarks, so late data is never dropped,
and each can be stopped at any point and restarted with the same output directory.
"""
