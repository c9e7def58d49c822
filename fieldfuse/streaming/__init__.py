"""Structured Streaming jobs. Each checkpoints to its output folder and resumes from there on restart."""
