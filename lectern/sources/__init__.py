"""Reading review files, telemetry logs and tables, and writing tables and text outputs."""
