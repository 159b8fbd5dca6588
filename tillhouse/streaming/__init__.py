"""Structured Streaming jobs. Each checkpoints to the warehouse and resumes from its checkpoint."""
