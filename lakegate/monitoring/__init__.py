"""Analytics over run status records, task logs and table commit logs."""
