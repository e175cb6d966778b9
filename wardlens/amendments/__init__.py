"""Incremental updates to saved tables for stays closed, corrected, added or withdrawn after the extract."""
