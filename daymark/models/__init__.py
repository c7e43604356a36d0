"""Statistical models that use calendar attributes as features."""
