"""Incremental jobs that keep billing tables current as inputs land."""
