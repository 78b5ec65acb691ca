"""Jobs that write results. Functions named ``start_*`` return the running streaming query."""
