"""Structured Streaming jobs.

Revisions can arrive years late and must not be dropped, so no job uses a watermark. Each call processes all
available data and returns; the next call resumes from the checkpoint.
"""
