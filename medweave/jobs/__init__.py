"""Restartable batch jobs that read their inputs, apply operators and store the results."""
