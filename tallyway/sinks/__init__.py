"""Writers for sorted text files, quarantine reports and versioned tables."""
