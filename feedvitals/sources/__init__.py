"""Readers and writers for input tables, binary snapshots, landed files, thresholds and warehouse tables."""
