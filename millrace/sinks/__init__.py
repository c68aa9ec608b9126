"""Sinks for writing batches. All are idempotent, so replaying a batch is safe."""
