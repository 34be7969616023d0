"""Column expressions shared by the jobs: token checks, parameter and body decoding, text."""
