"""Structured Streaming jobs: ratings and telemetry read as streams, results kept in tables.

Each job reads its table as a file stream, keeps its progress in a checkpoint folder and writes
its result to a table, so stopping and restarting it with the same output folder continues
where it stopped without losing or double counting rows. ``run_available`` processes what is
available and stops, which is how the jobs run from a scheduler or in tests.
"""
