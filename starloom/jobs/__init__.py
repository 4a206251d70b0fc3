"""Batch jobs that read files and write the warehouse tables atomically."""
