"""Operators that prepare training text: filters, labels, duplicates, search and packing."""
