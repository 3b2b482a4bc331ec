"""Readers and writers for files and message logs."""
