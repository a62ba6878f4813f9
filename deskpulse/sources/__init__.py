"""Readers for the fleet's input tables and writers for job results."""
