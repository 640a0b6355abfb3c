"""Scheduled batch jobs that read the inputs and update a stored table or model."""
