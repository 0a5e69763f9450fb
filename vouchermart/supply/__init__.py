"""Supply reports: which outlets and deals are live, and how that relates to sales."""
