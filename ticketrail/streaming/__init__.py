"""Structured Streaming jobs.

Each job is a :class:`~ticketrail.streaming.job.StreamJob` that can consume a topic indefinitely. A
companion function runs the job to completion over a stored table and returns the final result.
"""
