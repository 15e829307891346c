"""Readers for feed tables and files, and readers and writers for the data lake."""
