"""Jobs: one function per published result, reading a folder of tables."""
