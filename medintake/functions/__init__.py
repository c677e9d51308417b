"""Column functions: report patterns, white-space trimming, file names and slugs."""
