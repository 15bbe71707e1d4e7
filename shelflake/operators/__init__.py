"""Generic DataFrame and table operators, independent of any specific retail table."""
