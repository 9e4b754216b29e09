"""Whole passes: publish tables atomically and run the update pass."""
