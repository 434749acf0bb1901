"""Generic DataFrame operators that do not depend on platform-specific tables."""
