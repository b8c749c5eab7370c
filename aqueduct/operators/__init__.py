"""Reusable table transforms that the jobs are composed of."""
