"""Readers for the data lake, delivered files and relational databases."""
