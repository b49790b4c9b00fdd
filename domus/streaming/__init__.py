"""Structured Streaming loads: files and deliveries processed as they land, with checkpoints."""
