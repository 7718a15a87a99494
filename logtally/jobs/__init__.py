"""Batch jobs that write to caller-supplied folders. All are safe to rerun."""
