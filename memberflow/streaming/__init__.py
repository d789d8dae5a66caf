"""Structured Streaming jobs over the message log, and the utilities that make them restart-safe."""
