"""Revenue reports, statements and time series from SMS charging records."""
