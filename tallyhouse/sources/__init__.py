"""Readers and writers for table directories, deliveries, landing files and relational databases."""
