"""Structured Streaming jobs for files and notifications that arrive later.

Every job runs with ``trigger(availableNow=True)``: it processes what has
landed since the last committed batch and stops, so a scheduler can run it
repeatedly and a restart resumes from the checkpoint without duplicates.
"""
