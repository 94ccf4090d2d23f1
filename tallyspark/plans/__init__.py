"""Whole plans and jobs: staging, the profile, extract/transform/load and feed checks."""
