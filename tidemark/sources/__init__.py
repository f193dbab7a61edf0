"""Readers and writers: feeds, workbooks and the lake layers."""
