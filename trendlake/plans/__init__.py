"""Jobs that read from one data lake zone and write to the next."""
