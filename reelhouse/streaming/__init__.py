"""The catalog loads fed by Structured Streaming, with checkpointed progress
and sinks that a replayed micro-batch rewrites instead of repeating."""
