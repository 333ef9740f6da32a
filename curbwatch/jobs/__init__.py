"""Scheduled batch jobs that process inputs, write outputs and report excluded records."""
