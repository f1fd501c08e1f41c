"""Command-line jobs that read input folders and write keyed text output."""
