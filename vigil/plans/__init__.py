"""Whole jobs: read the tables of a folder, compose operators, write outputs."""
