"""Structured Streaming jobs over the usage feed and request streams."""
