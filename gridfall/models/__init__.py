"""Machine learning models for games and players."""
