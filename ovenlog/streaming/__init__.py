"""Structured Streaming jobs. None sets a watermark, because rows can arrive arbitrarily late."""
