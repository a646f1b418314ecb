"""Readers for the inputs in a data folder: tables, CSV exports, station files, feed pages and weather packs."""
