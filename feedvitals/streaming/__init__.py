"""Structured Streaming jobs.

Each ``start_*`` function returns the running query. By default it processes the available data and stops;
with ``every`` it triggers on that interval. When restarted on the same folder, it resumes from its
checkpoint. Every micro-batch is applied idempotently, so replays are safe.
"""
