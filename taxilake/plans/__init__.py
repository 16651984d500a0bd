"""Jobs: the warehouse, the interval pipeline, the monthly loader and reports."""
