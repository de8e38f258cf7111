"""Composite jobs: the scheduled runs built from the operators."""
