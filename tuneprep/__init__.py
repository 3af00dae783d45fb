"""Spark jobs that prepare instruction-tuning data and run model inference on prompts."""

__version__ = "0.1.0"
