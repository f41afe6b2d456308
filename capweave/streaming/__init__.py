"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late data is always accepted, so none of the jobs uses a watermark. Each job resumes from its
checkpoint on restart, and replaying a micro-batch is idempotent.
"""
