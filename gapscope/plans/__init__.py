"""Batch jobs that orchestrate operators and persist or export their results."""
