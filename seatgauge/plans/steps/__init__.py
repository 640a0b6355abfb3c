"""Queries that expose the intermediate output of each step in the daily pipeline.

Use them to debug an incorrect estimate or a missing flight.
They add no logic of their own and apply the same operators to the input tables as the jobs do.
"""
