"""Readers and writers for registry lots, sales, listings and reports."""
