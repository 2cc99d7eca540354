"""Machine learning models for players and teams. All training and scoring is distributed."""
