"""Reading and conforming feeds, and the tables jobs write."""
