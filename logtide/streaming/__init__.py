"""Structured Streaming jobs.  Every job is checkpointed; a restart resumes
from the last committed micro-batch without loss or double counting."""
