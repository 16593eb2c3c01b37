"""Models trained on word counts, road tags and route demand."""
