"""Structured Streaming jobs: every job takes a streaming frame of topic
envelopes, a checkpoint folder and output locations, and returns the started
``StreamingQuery`` handles."""
