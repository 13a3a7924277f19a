"""Structured Streaming jobs. None sets a watermark: a late forecast may still be the best one for its valid time."""
