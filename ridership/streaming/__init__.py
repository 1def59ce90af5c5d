"""Structured Streaming jobs.

Every job reads its table as a file stream with a declared schema, keeps progress and
state in a checkpoint under the session's shared folder, and writes each micro-batch
idempotently (a replayed batch id overwrites its own output), so a stop and restart
neither loses nor repeats output. ``trigger="available_now"`` drains what is there and
stops; any other trigger keeps the query running and returns it.
"""
