"""Checkpointed Structured Streaming jobs: file streams, the message topic, keyed loads."""
