"""Reading and writing the stored tables: typed scans, dump text, JSON lines, schema conforming."""
