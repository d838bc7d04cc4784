"""Plain Python reference implementations for all exact results, independent of the library."""
