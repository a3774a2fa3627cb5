"""Structured Streaming queries over the rating feed and the prediction requests."""
