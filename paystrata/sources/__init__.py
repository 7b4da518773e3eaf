"""Readers and writers for raw tables, CSV files and the layered warehouse."""
