"""Pipeline jobs that move feed data from one layer to the next."""
