"""Batch jobs that transform raw tables into published tables."""
