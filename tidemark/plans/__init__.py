"""Jobs that compose the operators over a data folder, one per supported query."""
