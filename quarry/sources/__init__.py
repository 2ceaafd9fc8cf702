"""Readers and writers: raw line logs with quarantine, text folders, CSV and JDBC."""
