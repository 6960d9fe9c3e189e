"""Structured Streaming jobs: land, curate and report as postings arrive.

Every job takes the folder it reads, the folder or table it writes, and a
checkpoint folder; progress lives in the checkpoint, so a job stopped at any
point resumes where it left off.  ``run_available`` processes what has
arrived and stops, which suits scheduled runs; ``start`` keeps running.
"""
