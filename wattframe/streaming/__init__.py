"""Continuous loading with Structured Streaming: file streams merged by key, watermarked hourly aggregates."""
