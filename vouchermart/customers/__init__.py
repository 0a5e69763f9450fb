"""Reports on buyers: activity, retention, value and promotion usage."""
