"""Whole jobs: extraction with sinks, work lists and the progress report."""
