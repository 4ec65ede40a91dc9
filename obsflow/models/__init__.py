"""Statistical models trained on the stored data layers."""
