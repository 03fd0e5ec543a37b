"""Command-line interface: one command per job, plus reports on an existing warehouse."""
