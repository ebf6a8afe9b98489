"""Structured Streaming jobs. None uses a watermark: late data is never dropped, and no message is counted twice."""
