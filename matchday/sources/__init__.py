"""Readers of the raw inputs and writers of the tables the jobs produce."""
