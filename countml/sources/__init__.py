"""Readers for count tables, templates and prediction files, and the sinks they are written to."""
