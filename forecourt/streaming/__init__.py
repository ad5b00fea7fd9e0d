"""Structured Streaming jobs that incrementally update tables and reports, handling late and duplicate rows."""
