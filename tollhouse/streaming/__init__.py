"""Structured Streaming loads. Each resumes from its checkpoint, processes all available data, then stops."""
