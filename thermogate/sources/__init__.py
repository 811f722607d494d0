"""Readers and writers for input tables, delivered files, ledgers, documents and committed folders."""
