"""Structured Streaming jobs over the keying stream of mission rows.

Every job checkpoints its progress and state under a checkpoint location, and its
sink writes each micro-batch idempotently by batch id, so a restart after a stop
neither loses nor double counts rows. Results do not depend on arrival order:
per-key state keeps the best version seen so far, not the first to arrive.
"""
