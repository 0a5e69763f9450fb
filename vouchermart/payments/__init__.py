"""Payment reports: gateway health, retries and recovered checkouts."""
