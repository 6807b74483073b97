"""Batch jobs run by the CLI. Each reads from input paths and writes to output paths."""
