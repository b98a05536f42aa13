"""DataFrame -> DataFrame operators: cleaning, contract checks and analytics."""
