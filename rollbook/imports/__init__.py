"""Load the school tables into a store and update them incrementally from the change feeds."""
