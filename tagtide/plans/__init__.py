"""Whole jobs built from the operators: the ingest job and its reports, publishing."""
