"""Column expressions shared by every job: grid cells, strict parsing, time buckets."""
