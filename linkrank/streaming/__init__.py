"""Structured Streaming jobs over the crawl link feed."""
