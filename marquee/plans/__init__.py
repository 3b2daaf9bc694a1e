"""Jobs that read stored tables and run the operators end to end."""
