"""Readers and writers for tables, directory trees, configs, logs, checkpoints and reports."""
