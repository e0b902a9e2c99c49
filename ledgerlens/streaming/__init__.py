"""Structured Streaming jobs: the usage rollup."""
