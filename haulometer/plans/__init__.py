"""End-to-end jobs. Each reads a data directory, runs several reports and checks, and publishes them together.

If no output directory is given, a job publishes to the session's working storage.
"""
