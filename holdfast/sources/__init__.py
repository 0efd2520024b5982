"""Reading the bank's tables and storing results."""
