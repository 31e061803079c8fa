"""Batch jobs. Each ``run_...`` function writes its tables under an output directory."""
