"""End-to-end jobs: each reads the input tables from a folder, runs one
application plan, writes the job's outputs and returns its result table."""
