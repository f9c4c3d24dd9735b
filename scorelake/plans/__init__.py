"""Batch jobs that load documents from the landing area through the raw and clean layers into the star schema."""
