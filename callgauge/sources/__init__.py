"""Readers and writers: exported tables, sheet exports, workbook reports, staff directory, snapshots."""
