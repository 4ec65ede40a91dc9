"""DataFrame operators that take their keys, ordering, rules and metrics as arguments."""
