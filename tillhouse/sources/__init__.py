"""Readers for landing files and input tables, and storage for named tables."""
