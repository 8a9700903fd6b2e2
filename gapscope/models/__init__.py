"""Statistical models for registries and clinical notes."""
