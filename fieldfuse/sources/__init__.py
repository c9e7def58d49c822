"""Readers and writers: tables, photo archives, CSV, JSON and resumable stores."""
