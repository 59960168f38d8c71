"""Utilities for reading the ticket tables and publishing job outputs."""
