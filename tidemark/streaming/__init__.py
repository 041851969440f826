"""Structured Streaming forms of the loads.

Landing lines arrive as files (each a batch of lines of one or more drops). Streams
use a checkpoint location, so a restart resumes from saved progress, and every sink
write is idempotent per micro-batch, so a batch replayed after a failure leaves the
tables as if it had run once.
"""
