"""Jobs that write to the warehouse. An interrupted job never leaves a partially written table."""
