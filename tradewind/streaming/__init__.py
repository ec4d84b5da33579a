"""Structured Streaming: watermarked window state and replay-safe micro-batch sinks."""
