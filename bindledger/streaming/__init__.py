"""Structured Streaming jobs.

Updates can arrive months late and must still be counted, so no job uses a watermark. Results depend on
event time, never on processing order or batch size. A job restarted with the same ``output_dir``
resumes from its checkpoint there.
"""
