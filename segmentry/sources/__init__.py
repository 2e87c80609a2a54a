"""Readers and writers for tables, CSV exports, monthly deliveries and small JSON documents."""
