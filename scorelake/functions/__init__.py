"""Column expressions for parsing loosely typed JSON and text into typed values, and for aliasing results."""
