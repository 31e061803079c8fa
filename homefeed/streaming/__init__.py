"""Structured Streaming jobs that incrementally update stored tables.

None of the jobs uses a watermark, because records can arrive months late and must still be
processed. Precedence is determined by a record's position in its feed, not by arrival time.
"""
