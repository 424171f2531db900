"""Reading delivered tables and objects, parsing CSV records, and writing
snapshots and stored tables."""
