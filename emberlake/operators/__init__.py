"""Generic DataFrame operators, independent of the two source feeds."""
