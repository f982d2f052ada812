"""Readers and writers for the archive, data lake, star count exports and warehouse tables."""
