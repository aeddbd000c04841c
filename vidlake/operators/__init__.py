"""DataFrame operators: each takes and returns a DataFrame and chains with
``DataFrame.transform``.  None of them collects data to the driver."""
