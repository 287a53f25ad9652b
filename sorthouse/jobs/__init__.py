"""End-to-end batch jobs that read inputs, write outputs and return the result."""
