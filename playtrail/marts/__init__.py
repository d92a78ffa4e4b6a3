"""Data mart definitions as plain DataFrame transformations, and the warehouse that serves them."""
