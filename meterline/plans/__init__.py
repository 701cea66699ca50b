"""Composition of the operators into runs, jobs and named queries."""
