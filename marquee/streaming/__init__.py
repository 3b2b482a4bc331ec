"""Structured Streaming jobs: file streams of sensor readings and message topics."""
