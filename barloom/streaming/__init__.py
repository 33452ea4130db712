"""Structured Streaming jobs that incrementally update tables as new files arrive.

Results are independent of batch size, and jobs restart without losing or duplicating rows. No job
uses a watermark, because late data must be processed regardless of its delay.
"""
