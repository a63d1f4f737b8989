"""Structured Streaming: applying change sets as they land."""
