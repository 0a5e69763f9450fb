"""The eleven reporting tables and the nightly refresh that loads them."""
