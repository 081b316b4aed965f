"""Column expressions used by the operators and the parcel preset."""
