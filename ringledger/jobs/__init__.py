"""Batch jobs that update a store or publish files from it."""
