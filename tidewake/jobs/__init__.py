"""Batch jobs that move data from one layer of the lake to the next."""
