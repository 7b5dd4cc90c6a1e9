"""Card-level jobs: history features, risk profiles and the profile store."""
