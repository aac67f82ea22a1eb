"""Models, hot/cold merges and refresh bookkeeping."""
