"""Structured Streaming versions of the staging and feature jobs."""
