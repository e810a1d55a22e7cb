"""Models trained on the fetch log and the catalogue."""
