"""End-to-end batch jobs: each reads its input, runs operators and reports, and writes the result."""
