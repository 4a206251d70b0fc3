"""Identity resolution: match customer accounts and records that belong to the same person."""
