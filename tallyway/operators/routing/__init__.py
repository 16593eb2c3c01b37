"""Route searches and the reports that build on them."""
