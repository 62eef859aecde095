"""Incremental jobs that keep call tables and totals current as exports arrive."""
