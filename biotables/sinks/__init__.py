"""Sinks: CSV folders for the publishing portal, versioned tables, archives."""
