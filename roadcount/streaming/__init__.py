"""Structured Streaming forms of the frame job and running monitors over the queue."""
