"""Batch jobs that load, store, correct and publish readings and their statistics."""
