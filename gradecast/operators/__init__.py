"""The data work of a standardisation run, as DataFrame transformations."""
